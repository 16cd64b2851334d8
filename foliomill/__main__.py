"""Entry point for ``python -m foliomill`` and ``spark-submit``."""

import sys

from foliomill.cli import main

if __name__ == "__main__":
    sys.exit(main())
