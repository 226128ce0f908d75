"""Entry point for ``python -m ordermart``; can also be run with ``spark-submit``."""

import sys

from ordermart.cli import main

if __name__ == "__main__":
    sys.exit(main())
