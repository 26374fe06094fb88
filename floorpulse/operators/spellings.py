"""Normalize label variants (case, spacing, dashes) that make one machine or site appear as two."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lower,
    regexp_replace,
    struct,
    trim,
)

from floorpulse.functions.readings import present, unpivot_values
from floorpulse.operators.skew import join_lookup, with_group_aggregates
from floorpulse.sources.storage import checkpointed

LABEL_FIELDS = ("machine_id", "location", "status", "operator_id", "error_code")


def find_spelling_variants(
    readings: DataFrame, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Map each variant ``spelling`` of a label to its canonical ``usual_spelling``.

    The most frequent spelling is canonical; ties go to the first in code point order.
    """
    labels = unpivot_values({field: col(field) for field in fields}).alias(
        "field", "spelling"
    )
    counts_df = checkpointed(
        readings.select(labels)
        .filter(present("spelling"))
        .groupBy("field", "spelling")
        .agg(count("*").alias("reading_count"))
    )
    sort_key = struct((-col("reading_count")).alias("rarity"), "spelling")
    ranked_df = counts_df.withColumns(
        {"label": _normalize_label(col("spelling")), "rank": sort_key}
    )
    return (
        with_group_aggregates(ranked_df, ["field", "label"], usual=(F.min, "rank"))
        .filter(col("spelling") != col("usual.spelling"))
        .select(
            *counts_df.columns,
            col("usual.spelling").alias("usual_spelling"),
            (-col("usual.rarity")).alias("usual_count"),
        )
    )


def normalize_spellings(
    readings: DataFrame, variants_df: DataFrame, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Replace each listed variant with its canonical spelling in batch or streaming readings."""
    columns = readings.columns
    for field in fields:
        replacements_df = variants_df.filter(col("field") == field).select(
            col("spelling").alias(field), "usual_spelling"
        )
        readings = (
            join_lookup(readings, replacements_df, [field], "left")
            .withColumn(field, coalesce("usual_spelling", field))
            .select(columns)
        )
    return readings


def _normalize_label(spelling: Column) -> Column:
    single_spaced = regexp_replace(spelling, r"[\s\p{Z}]+", " ")
    return lower(trim(regexp_replace(single_spaced, r"\p{Pd}", "-")))
