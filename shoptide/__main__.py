"""CLI entry point. Run as ``python -m shoptide``, or pass this file to spark-submit."""

import sys

from shoptide.cli import main

sys.exit(main())
