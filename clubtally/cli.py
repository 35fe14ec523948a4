"""Command-line interface: `python -m clubtally <query> <data_dir> [<output_dir>]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException

from clubtally.catalog import Queries, discover_queries
from clubtally.plans.loading.audit import IntegrityError
from clubtally.plans.loading.dumps import CorruptDumpError
from clubtally.session import build_session
from clubtally.sources.journal import Journal
from clubtally.sources.tables import SchemaMismatchError, TableExistsError

log = logging.getLogger("clubtally")

# An entry point that declares one of these parameters gets a CLI option of the same name.
OPTIONS = {
    "strict": {"action": "store_true", "help": "fail on any fault in the tables"},
    "feed_dir": {
        "help": "follow the files landing here, instead of replaying the stored tables"
    },
    "n_batches": {"type": int, "help": "the number of batches to work in"},
    "redo": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "first days of months to redo",
    },
}


def main(argv: Sequence[str] | None = None, queries: Queries | None = None) -> int:
    """Run one of `queries` (default: the gym queries). Return exit code 1 on a data error."""
    args = vars(_build_parser(queries or discover_queries()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _run_query(**args)
    except (
        AnalysisException,
        CorruptDumpError,
        IntegrityError,
        SchemaMismatchError,
        TableExistsError,
    ) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    return 0


def _run_query(
    name: str, query: Callable, data_dir: str, output_dir: str | None, **options
) -> None:
    spark = build_session()
    if "output_dir" in inspect.signature(query).parameters:
        result_df = query(spark, data_dir, output_dir, **options)
    else:
        result_df = query(spark, data_dir)
        if output_dir:
            with Journal(spark, output_dir).publish() as entry:
                entry.write(name, result_df)
    if not output_dir:
        result_df.show()


def _build_parser(queries: Queries) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clubtally", description="Run a report or job."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="query", required=True)
    for name, query in queries.items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="the folder with the tables")
        subparser.add_argument(
            "output_dir", nargs="?", help="where to publish; else rows are shown"
        )
        for option, parameter in inspect.signature(query).parameters.items():
            if option in OPTIONS:
                flag = f"--{option.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=parameter.default, **OPTIONS[option]
                )
    return parser
