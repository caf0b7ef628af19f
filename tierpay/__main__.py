"""Entry point for ``python -m tierpay`` and ``spark-submit``."""

import sys

from tierpay.cli import main

if __name__ == "__main__":
    sys.exit(main())
