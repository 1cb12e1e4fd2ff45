"""Entry point for ``python -m barwarden`` and ``spark-submit``."""

import sys

from barwarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
