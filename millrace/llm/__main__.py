"""CLI entry point for the corpus commands: ``python -m millrace.llm <command> --option value``."""

from millrace.cli import main
from millrace.llm import commands
from millrace.queries.catalog import public_functions

if __name__ == "__main__":
    main(offered=public_functions([commands]))
