"""Entry point for ``python -m gramsieve`` and ``spark-submit``."""

import sys

from gramsieve.cli import main

sys.exit(main())
