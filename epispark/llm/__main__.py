"""Entry point for the corpus jobs: ``python -m epispark.llm JOB --input FOLDER --output FOLDER``."""

import sys

from epispark.cli import main
from epispark.llm.jobs import JOBS

sys.exit(main(jobs=JOBS))
