"""CLI for the corpus jobs: ``python -m filinglake.llm JOB FOLDER [options]``."""

from filinglake.cli import main
from filinglake.llm import jobs
from filinglake.plans import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
