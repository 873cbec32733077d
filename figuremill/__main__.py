"""CLI entry point for ``python -m figuremill`` and ``spark-submit``."""

import sys

from figuremill.cli import main

if __name__ == "__main__":
    sys.exit(main())
