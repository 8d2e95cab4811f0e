"""CLI entry point for `python -m salesloom`."""

import sys

from salesloom.cli import main

sys.exit(main())
