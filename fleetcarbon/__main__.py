"""Entry point for `python -m fleetcarbon` and `spark-submit`."""

import sys

from fleetcarbon.cli import main

if __name__ == "__main__":
    sys.exit(main())
