"""Check that salted joins and aggregates match unsalted results and spread hot keys over tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    raise_error,
    row_number,
    spark_partition_id,
    when,
)

from floorpulse.operators import skew
from floorpulse.session import overridden
from tests.comparing import collect_sorted_rows

NUM_ROWS = 6000
STATIC_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 11 > 0, col("id") % 50)
    return spark.range(NUM_ROWS).withColumn("key", key)


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_is_broadcast_only_within_size_limit(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (7, "c"), (None, "d")], ["key", "name"]
    )
    expected = collect_sorted_rows(rows.join(lookup_df, "key", how))
    with overridden(spark, STATIC_SHUFFLE_CONF):
        broadcast_df = skew.join_lookup(rows, lookup_df, ["key"], how)
        salted_df = skew.join_lookup(rows, lookup_df, ["key"], how, broadcast_bytes=10)
        assert (
            collect_sorted_rows(broadcast_df)
            == collect_sorted_rows(salted_df)
            == expected
        )
        assert (
            get_max_partition_fraction(salted_df)
            < 0.35
            < get_max_partition_fraction(rows.join(lookup_df, "key", how))
        )


def test_group_aggregates_match_window_aggregates(spark, rows):
    window_spec = Window.partitionBy("key")
    expected = collect_sorted_rows(
        rows.select("*", F.sum("id").over(window_spec), F.min("id").over(window_spec))
    )
    with overridden(spark, STATIC_SHUFFLE_CONF):
        result_df = skew.with_group_aggregates(
            rows, ["key"], total=(F.sum, "id"), least=(F.min, "id")
        )
        assert collect_sorted_rows(result_df) == expected
        assert get_max_partition_fraction(result_df) < 0.25


def test_semi_join_with_small_key_set_filters_before_shuffle(spark, rows, capsys):
    filter_keys_df = spark.createDataFrame(
        [(0,), (0,), (7,), (99,), (None,)], "key long"
    )
    distinct_keys_df = rows.select("key").distinct()
    with overridden(spark, STATIC_SHUFFLE_CONF):
        broadcast_df, shuffled_df = (
            skew.semi_join(distinct_keys_df, filter_keys_df, "key", limit)
            for limit in (1000, 10)
        )
        assert (
            collect_sorted_rows(broadcast_df)
            == collect_sorted_rows(shuffled_df)
            == [(0,), (7,)]
        )
        broadcast_df.explain()
        assert (
            "BroadcastHashJoin"
            in capsys.readouterr().out.partition("hashpartitioning")[2]
        )
        shuffled_df.explain()
        assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "key_bytes, is_broadcast", [(0, True), (skew.BROADCAST_BYTES + 1, False)]
)
def test_semi_join_skips_size_scan_when_key_size_is_known(
    spark, capsys, key_bytes, is_broadcast
):
    unreadable_df = spark.range(1).select(raise_error("read").cast("long").alias("id"))
    with overridden(spark, STATIC_SHUFFLE_CONF):
        skew.semi_join(
            spark.range(9), unreadable_df, "id", key_bytes=key_bytes
        ).explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize("broadcast_bytes", [10, skew.BROADCAST_BYTES])
def test_anti_join_matches_builtin_left_anti_join(spark, rows, broadcast_bytes):
    excluded_keys_df = spark.createDataFrame([(0,), (0,), (7,), (None,)], "key long")
    expected = collect_sorted_rows(
        rows.join(excluded_keys_df, "key", "left_anti"), *rows.columns
    )
    assert (
        collect_sorted_rows(
            skew.anti_join(rows, excluded_keys_df, "key", broadcast_bytes)
        )
        == expected
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_matches_row_number_filter(rows, count):
    rank = row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    expected = collect_sorted_rows(
        rows.withColumn("rank", rank).filter(col("rank") <= count)
    )
    assert (
        collect_sorted_rows(
            skew.top_n_per_group(rows, ["key"], [desc("id")], count, "rank")
        )
        == expected
    )
