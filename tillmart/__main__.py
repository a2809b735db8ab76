"""CLI entry point for ``python -m tillmart`` and ``spark-submit``."""

import sys

from tillmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
