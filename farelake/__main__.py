"""CLI entry point for `python -m farelake` and spark-submit."""

import sys

from farelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
