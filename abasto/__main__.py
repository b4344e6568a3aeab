"""Entry point for ``python -m abasto`` and for spark-submit."""

import sys

from abasto.cli import main

if __name__ == "__main__":
    sys.exit(main())
