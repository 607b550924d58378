"""Entry point for ``python -m skyframe`` and ``spark-submit``."""

import sys

from skyframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
