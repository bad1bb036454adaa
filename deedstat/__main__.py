"""CLI entry point for ``python -m deedstat`` and ``spark-submit``."""

import sys

from deedstat.cli import main

if __name__ == "__main__":
    sys.exit(main())
