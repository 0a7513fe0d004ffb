"""Entry point for `python -m workgauge` and spark-submit."""

import sys

from workgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
