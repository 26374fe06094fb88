"""Tests that each query with a reference SQL statement returns the same result as that SQL."""

import inspect

import pytest

from floorpulse.plans import decoding
from floorpulse.plans.catalog import named_queries
from tests.comparing import assert_matches_sql

QUERIES = named_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
} | {"clean_archive_by_sql": decoding.CLEANED_ARCHIVE_SQL}

# One representative query for each way of writing a result or running an intermediate action.
SIDE_EFFECT_QUERIES = [
    "stream_machine_metrics",
    "stream_overheat_alarms",
    "merge_late_window_metrics",
    "merge_log_into_archive",
    "monitor_log_topics",
    "sample_log_tail",
    "size_watermark_delay",
    "machine_proximity_clusters",
]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), SQL_STATEMENTS[name], sample_dir
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir)


@pytest.mark.parametrize("name", SIDE_EFFECT_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), SQL_STATEMENTS[name], empty_dir)
