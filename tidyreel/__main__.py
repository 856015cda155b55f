"""The entry point for ``python -m tidyreel`` and ``spark-submit``."""

import sys

from tidyreel.cli import main

if __name__ == "__main__":
    sys.exit(main())
