"""CLI entry point, run with `python -m fareline` or as the spark-submit application file."""

import sys

from fareline.cli import main

sys.exit(main())
