"""CLI entry point for ``python -m attemptlake`` and ``spark-submit``."""

import sys

from attemptlake.cli import main

sys.exit(main())
