"""Command-line entry point for the corpus operators."""

import sys

from platterlake.llm.cli import main

sys.exit(main())
