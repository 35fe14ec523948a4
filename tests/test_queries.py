"""Test query entry points against their reference SQL, or a brute-force check if they have none."""

import inspect

import pytest

from clubtally import Journal
from clubtally.catalog import discover_queries
from clubtally.sources.keyed import KeyedTable
from clubtally.sources.tables import TableExistsError
from tests.support import assert_matches_reference, tuples, write_tables

# These queries compute a total, a range or a model that is undefined for empty input.
BENCHMARK_QUERIES = [
    "load_tables",
    "write_table",
    "signup_growth",
    "hourly_demand",
    "merge_enrollment_changes",
    "month_end_billing",
    "bill_summary_by_type",
    "activity_revenue_ranking",
    "teaching_teams",
    "activity_centrality",
    "approx_rolling_members",
    "approx_popular_activities",
    "gold_propensity",
    "member_segments",
    "signup_forecast",
    "prorated_bills",
    "publish_session_calendar",
    "dump_and_restore",
    "allocate_class_places",
    "rebuild_timetable",
]

# Batch queries that append to their tables instead of overwriting them.
APPENDING_QUERIES = {
    "billing_run",
    "billing_run_restart",
    "bill_adjustments",
    "import_signup_lines",
}
# Key columns of the tables that the merge queries upsert into on every run.
MERGE_KEYS = {
    "members": ["member_id"],
    "enrollments": ["member_id", "activity_id"],
    "unknown_kinds": ["change_id"],
}


def read_published_tables(query_name: str, journal: Journal) -> dict[str, list[tuple]]:
    """Return the rows visible to readers for each table in a query's journal, including side outputs."""
    tables = {table for entry in journal.newest_first() for table in entry.schemas}
    if query_name.startswith("stream_") or query_name in APPENDING_QUERIES:
        dfs = {table: journal.read_appended(table) for table in tables}
    else:
        dfs = {table: journal.read(table) for table in tables}
        for table, keys in MERGE_KEYS.items():
            if f"{table}_upserts" in tables:
                dfs[f"{table}_upserts"] = KeyedTable(journal, table, keys).read()
    return {
        table: sorted(df.toArrow().to_pylist(), key=str) for table, df in dfs.items()
    }


@pytest.mark.parametrize("name", discover_queries())
def test_query_matches_reference_on_edge_cases(spark, awkward_dir, journal, name):
    """Queries that publish output are rerun against the same directory to check idempotency."""
    query = discover_queries()[name]
    output_args = (
        [journal.path] if "output_dir" in inspect.signature(query).parameters else []
    )
    assert (
        assert_matches_reference(
            name, query(spark, awkward_dir, *output_args), awkward_dir
        ).num_rows
        > 0
    )
    if name == "write_table":
        with pytest.raises(TableExistsError):
            query(spark, awkward_dir, *output_args)
    elif output_args:
        first_run_tables = read_published_tables(name, journal)
        assert_matches_reference(
            name, query(spark, awkward_dir, *output_args), awkward_dir
        )
        assert read_published_tables(name, journal) == first_run_tables


@pytest.mark.parametrize("name", BENCHMARK_QUERIES)
def test_query_matches_reference_on_empty_tables(spark, tmp_path, name):
    empty_dir = write_tables(tmp_path, {})
    assert_matches_reference(
        name, discover_queries()[name](spark, empty_dir), empty_dir
    )
