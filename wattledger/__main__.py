"""CLI entry point. Run `python -m wattledger` or pass this file to `spark-submit`."""

import sys

from wattledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
