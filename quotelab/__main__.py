"""Entry point for ``python -m quotelab`` and ``spark-submit``."""

import sys

from quotelab.cli import main

sys.exit(main())
