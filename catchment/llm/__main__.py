"""Run a corpus job: ``python -m catchment.llm <job> --data-dir ...``."""

from catchment.cli import main
from catchment.llm import jobs

if __name__ == "__main__":
    main(packages=[jobs])
