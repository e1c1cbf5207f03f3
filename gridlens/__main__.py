"""Entry point for `python -m gridlens` and for `spark-submit`."""

import sys

from gridlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
