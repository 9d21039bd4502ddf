"""Command-line entry point."""

import sys

from platterlake.cli import main

sys.exit(main())
