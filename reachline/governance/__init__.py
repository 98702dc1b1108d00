"""Data governance: row-level access control, column masking and PII retention."""
