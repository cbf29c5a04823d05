"""Run a corpus job: ``python -m tillhouse.llm --help``."""

from tillhouse.cli import main
from tillhouse.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
