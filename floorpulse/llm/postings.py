"""Find keys shared between documents in a single shuffle, without generating pairs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from floorpulse.operators.skew import join_lookup

_SAMPLE_ONE_IN = 256
_HOT_KEY_THRESHOLD = 16


def find_shared_postings(
    df: DataFrame, build_postings: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the postings whose ``key`` occurs more than once, adding ``n_holders`` and ``home``.

    ``build_postings`` maps rows to postings with a ``key``, a ``holder`` and any other columns.
    Both added columns are constant per key: ``home`` is a representative holder to group by, and
    ``n_holders`` is the posting count, which is an estimate for keys with thousands of holders.

    Hot keys are detected up front from a sample. They are known to be shared, so their postings
    need not be co-located and are salted by holder to avoid skew. All other keys are counted
    exactly, so sampling affects how a posting is partitioned but never whether it is returned.
    """
    hot_keys = (
        build_postings(df.sample(1 / _SAMPLE_ONE_IN, seed=1))
        .groupBy("key")
        .agg(count("*").alias("sightings"), F.min("holder").alias("sighted_at"))
        .filter(col("sightings") >= _HOT_KEY_THRESHOLD)
    )
    postings = build_postings(df)
    sample_count = col("sightings")
    key_window = Window.partitionBy(
        "key", when(sample_count.isNotNull(), col("holder"))
    )
    return (
        join_lookup(postings, hot_keys, ["key"], "left")
        .select(
            *postings.columns,
            coalesce(sample_count * _SAMPLE_ONE_IN, count("*").over(key_window)).alias(
                "n_holders"
            ),
            coalesce("sighted_at", F.min("holder").over(key_window)).alias("home"),
        )
        .filter(col("n_holders") > 1)
    )
