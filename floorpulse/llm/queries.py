"""Queries that apply the corpus operators to full tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from floorpulse.llm import (
    html_text,
    jaccard_join,
    language_id,
    minhash,
    packing,
    pivot_search,
    repeats,
    sentence_pieces,
    toxicity,
)
from floorpulse.llm.batches import text_or_empty
from floorpulse.llm.corpus import is_held_out, read_corpus
from floorpulse.llm.count_tree import Similarity
from floorpulse.llm.tokens import ID_BYTES, tokenize_into_pieces, vocabulary_path

TOXICITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def tokenize_and_pack(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences and its token ids' CRC-32."""
    vocabulary = vocabulary_path(PACKING_VOCABULARY)
    pieces = tokenize_into_pieces(docs, vocabulary, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_language_model(
    spark: SparkSession, data_dir: str
) -> language_id.LanguageModel:
    """Train the language identification model on all documents that are not held out."""
    return language_id.train_language_model(
        read_corpus(spark, data_dir).filter(~is_held_out())
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on labelled documents that are not held out."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity_model(read_corpus(spark, data_dir), labels)


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using verified MinHash LSH candidates."""
    return minhash.find_near_duplicates(read_corpus(spark, data_dir))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return tokenize_and_pack(read_corpus(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth vector by integer inner product."""
    vectors = pivot_search.quantize_embeddings(
        read_corpus(spark, data_dir, "embeddings"), scale=256
    )
    query_vectors = vectors.filter(col("vec_id") % 50 == 0)
    return pivot_search.search(pivot_search.build_index(vectors), query_vectors, k=5)


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    docs = read_corpus(spark, data_dir)
    return sentence_pieces.round_trip(docs, vocabulary_path(PIECE_MODEL)).select(
        "doc_id",
        (octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    scored = toxicity.score_toxicity(
        read_corpus(spark, data_dir), build_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 90% word-trigram Jaccard similarity."""
    similarity = Similarity(shingle_words=3, percent=90)
    return jaccard_join.cluster_similar_documents(
        read_corpus(spark, data_dir), similarity
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing repeated passages of at least 400 bytes."""
    spans = col("repeats")
    n_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return repeats.mark_repeats(read_corpus(spark, data_dir), min_bytes=400).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(repeats.text_bytes_outside_spans(spans), 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and held-out flag."""
    predictions = language_id.predict_language(
        read_corpus(spark, data_dir), build_language_model(spark, data_dir)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return html_text.extract_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
