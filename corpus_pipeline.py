"""Build packed training sequences from raw documents: filter, deduplicate, pack.

Each stage consumes the output of the previous one. Both models are trained on the tables in the
data directory, so their quality does not depend on upstream filtering.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from floorpulse.llm import queries
from floorpulse.llm.corpus import read_corpus
from floorpulse.llm.jaccard_join import keep_one_per_class
from floorpulse.llm.language_id import UNDETERMINED, predict_language
from floorpulse.llm.repeats import remove_repeats
from floorpulse.llm.toxicity import score_toxicity
from floorpulse.sources.storage import new_run_folder, materialize_parquet

MIN_LANGUAGE_SCORE = 0.5
MIN_PASSAGE_BYTES = 250  # 50 words at 5 bytes each (four letters and a space).


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a language score below ``MIN_LANGUAGE_SCORE``."""
    predictions_df = predict_language(
        _wrap_input_rows(docs), queries.build_language_model(spark, sf_dir)
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return predictions_df.filter(is_known).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic content anywhere in their text."""
    scored_df = score_toxicity(
        _wrap_input_rows(docs), queries.build_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles)."""
    return keep_one_per_class(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages and drop any documents left blank as a result."""
    has_repeats = size("repeats") > 0
    text = col("text")
    updated_row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return (
        remove_repeats(_wrap_input_rows(docs), MIN_PASSAGE_BYTES)
        .filter(~has_repeats | text.rlike(r"\S"))
        .select(inline(array(when(has_repeats, updated_row).otherwise(col("row")))))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks into training sequences."""
    return queries.tokenize_and_pack(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in shared storage."""
    run_dir = new_run_folder(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest the original ``row`` so outputs cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
