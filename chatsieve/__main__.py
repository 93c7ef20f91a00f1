"""Entry point for ``python -m chatsieve`` and ``spark-submit``."""

import sys

from chatsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
