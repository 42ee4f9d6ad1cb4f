"""CLI entry point for ``python -m hearthlog`` and ``spark-submit``."""

import sys

from hearthlog.cli import main

if __name__ == "__main__":
    sys.exit(main())
