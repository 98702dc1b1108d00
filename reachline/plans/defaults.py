"""Default as-of timestamp for the ready-to-run queries."""

from datetime import datetime

AS_OF = datetime(2026, 7, 1)
