"""The command line of the corpus jobs: `python -m tillbook.llm JOB DATA_DIR [options]`."""

from tillbook.catalog import discover_jobs
from tillbook.cli import main
from tillbook.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
