"""Command-line interface: `python -m clubtally.llm <query> <data_dir> [<output_dir>]`."""

from clubtally.catalog import get_module_queries
from clubtally.cli import main
from clubtally.llm import queries

raise SystemExit(main(queries=get_module_queries(queries)))
