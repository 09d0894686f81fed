"""CLI entry point: ``python -m clickloom.llm <job> <data folder> [--set name=value ...]``."""

from clickloom.cli import main
from clickloom.llm import jobs

main(topics=[jobs])
