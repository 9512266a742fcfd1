"""Run with ``python -m stockaudit``."""

import sys

from stockaudit.cli import main

if __name__ == "__main__":
    sys.exit(main())
