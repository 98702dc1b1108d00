"""CLI entry point for ``python -m reachline`` and spark-submit."""

import sys

from reachline.cli import main

if __name__ == "__main__":
    sys.exit(main())
