"""CLI entry point for the corpus jobs: `python -m roadpulse.llm JOB DATA_DIR [options]`."""

from roadpulse.cli import main
from roadpulse.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
