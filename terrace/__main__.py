"""Entry point for ``python -m terrace`` and ``spark-submit``."""

import sys

from terrace.cli import main

sys.exit(main())
