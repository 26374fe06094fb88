"""Read the corpus tables and define the 20% holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from floorpulse.sources.tables import table_path

_FOLDS = 5


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages``, ``conversations`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is held out of training for evaluation."""
    return crc32(col("doc_id").cast("string")) % _FOLDS == 0
