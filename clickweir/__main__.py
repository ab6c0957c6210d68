"""Entry point for ``python -m clickweir`` and ``spark-submit``."""

import sys

from clickweir.cli import main

sys.exit(main())
