"""Command-line entry point."""

import sys

from barlake.cli import main

sys.exit(main())
