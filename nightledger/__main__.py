"""CLI entry point for ``python -m nightledger`` and ``spark-submit``."""

import sys

from nightledger.cli import main

sys.exit(main())
