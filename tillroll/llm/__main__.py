"""Command-line entry point for the corpus jobs: ``python -m tillroll.llm JOB DATA_DIR``."""

import sys

from tillroll.catalog import discover_jobs
from tillroll.cli import main
from tillroll.llm import queries

if __name__ == "__main__":
    sys.exit(main(catalog=discover_jobs([queries])))
