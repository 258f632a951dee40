"""CLI entry point: ``python -m orderloom.llm QUERY --data FOLDER --output FOLDER [options]``."""

import sys

from orderloom.cli import main
from orderloom.llm import queries
from orderloom.registry import get_module_jobs

if __name__ == "__main__":
    # Always save the result rows, even for queries that also write files to the output folder.
    sys.exit(main([*sys.argv[1:], "--save-result"], get_module_jobs(queries)))
