"""CLI entry point for the text jobs: `python -m pricewright.llm <job> <data_dir> [options]`."""

from pricewright.cli import main
from pricewright.llm.jobs import JOBS

main(available={job.__name__: job for job in JOBS})
