"""Entry point for ``python -m oddsledger`` and spark-submit."""

import sys

from oddsledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
