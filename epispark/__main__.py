"""Entry point for ``python -m epispark`` and for ``spark-submit``."""

import sys

from epispark.cli import main

sys.exit(main())
