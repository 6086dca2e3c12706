"""Entry point for ``python -m quadbyte`` and for ``spark-submit``."""

import sys

from quadbyte.cli import main

if __name__ == "__main__":
    sys.exit(main())
