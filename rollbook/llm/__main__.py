"""CLI entry point: ``python -m rollbook.llm JOB FOLDER [options]``."""

from rollbook.cli import main
from rollbook.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
