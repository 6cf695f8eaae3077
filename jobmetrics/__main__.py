"""Entry point for ``python -m jobmetrics`` and for ``spark-submit``."""

import sys

from jobmetrics.cli import main

if __name__ == "__main__":
    sys.exit(main())
