"""CLI entry point. Run ``python -m candlewright`` or pass this file to ``spark-submit``."""

import sys

from candlewright.cli import main

if __name__ == "__main__":
    sys.exit(main())
