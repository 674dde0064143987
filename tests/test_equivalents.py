"""Check that every query with a SQL equivalent returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lauter.plans.catalog import discover_queries
from lauter.plans.equivalents import find_sql_files
from tests.comparison import assert_same_rows, rows_of, run_equivalent_sql

QUERIES = discover_queries()

SQL_NAMES = {
    **{name: name for name in QUERIES if name in find_sql_files()},
    "table_scan": "current_listings",
    "stream_location_summary": "location_summary",
}

# Columns that depend on processing time, the file writer or arrival order.
NONDETERMINISTIC_COLUMNS = {
    "location_summary": ["last_update"],
    "stamp_processing_time": ["ingestion_timestamp"],
    "partitioned_write": ["n_files"],
    "stream_new_versions": ["record_no", "run_id"],
}

# The edge-case dataset also runs with a non-UTC time zone and automatic broadcast joins disabled.
SETTINGS = {
    "sample": {},
    "awkward": {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir):
    """Run the selected comparisons concurrently in separate sessions to avoid idle cores."""
    dataset_dirs = {"sample": data_dir, "awkward": awkward_dir}

    def assert_query_matches_sql(dataset: str, name: str) -> None:
        session = spark.newSession()
        for key, value in SETTINGS[dataset].items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, dataset_dirs[dataset]).drop(
            *NONDETERMINISTIC_COLUMNS.get(name, ())
        )
        expected = run_equivalent_sql(dataset_dirs[dataset], SQL_NAMES[name])
        assert expected, "an empty result would prove little"
        assert sorted(result_df.columns) == sorted(expected[0])
        assert_same_rows(rows_of(result_df), expected, result_df.columns)

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(assert_query_matches_sql, *case) for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", SQL_NAMES)
def test_query_matches_equivalent_sql(comparisons, tables, name):
    comparisons[tables, name].result()
