"""CLI entry point: `python -m dockside --help`."""

import sys

from dockside.cli import main

if __name__ == "__main__":
    sys.exit(main())
