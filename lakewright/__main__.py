"""Entry point for ``python -m lakewright``."""

import sys

from lakewright.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
