"""Entry point for ``python -m searchtrail`` and ``spark-submit``."""

import sys

from searchtrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
