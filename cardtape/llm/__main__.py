"""CLI entry point for the corpus jobs: `python -m cardtape.llm <job> <data_dir> [options]`."""

from cardtape.cli import main
from cardtape.jobs import discover_jobs
from cardtape.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
