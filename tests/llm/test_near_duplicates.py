"""Tests for the Jaccard join and MinHash against a brute-force all-pairs reference."""

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from floorpulse.llm import cells, jaccard_join, minhash, queries
from floorpulse.llm.corpus import read_corpus
from floorpulse.llm.count_tree import CountVectors, Similarity
from floorpulse.llm.words import shingle_sets
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    shingle_set,
)

CORPUS = [
    *EDGE_CASE_TEXTS * 2,
    *(replace_random_words(random_text(120, 1), seed % 6, seed) for seed in range(70)),
    *accumulate(
        range(12),
        lambda text, seed: replace_random_words(text, 1, seed),
        initial=random_text(70, 2),
    ),
    *(
        " ".join(random_text(60, 3).split()[:count])
        for count in (*range(1, 14), 20, 22, 24, 47, 52, 60)
    ),
    *(f"{random_text(100, 4)} {random_text(seed // 2, seed)}" for seed in range(6, 46)),
    *(random_text(30, seed) for seed in range(50, 70)),
    "Case\tAND spacing",
    "case and\n spacing ",
]


def reference_duplicate_pairs(texts, similarity):
    shingles = [shingle_set(text, similarity.shingle_words) for text in texts]
    return [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= similarity.percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]


def reference_duplicate_clusters(texts, similarity):
    labels = np.arange(len(texts))
    for pair in reference_duplicate_pairs(texts, similarity):
        min_label, max_label = sorted(labels[list(pair)])
        labels[labels == max_label] = min_label
    shingle_counts = [
        len(shingle_set(text, similarity.shingle_words)) for text in texts
    ]
    return list(zip(range(len(texts)), shingle_counts, labels.tolist()))


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_count_tree_finds_all_similar_pairs_and_prunes_candidates(percent, monkeypatch):
    texts = [text for text in CORPUS if text and text.strip()]
    similarity = Similarity(3, percent)
    vectors = CountVectors(*shingle_sets(pa.array(texts), 3), similarity)
    candidates = []
    original_verify = vectors._verified
    monkeypatch.setattr(
        vectors,
        "_verified",
        lambda *pair: candidates.append(pair) or original_verify(*pair),
    )
    pairs = vectors.links(np.arange(len(texts)), np.arange(len(texts)))
    assert sorted(tuple(sorted(pair)) for pair in pairs) == reference_duplicate_pairs(
        texts, similarity
    )
    assert percent < 80 or len(candidates) < 2 * len(pairs)


@pytest.mark.parametrize(
    "similarity, block_shingles",
    [
        (Similarity(3, 90), 4096),
        (Similarity(5, 80), 4096),
        (Similarity(1, 50), 1 << 20),
    ],
)
def test_clusters_are_exact_regardless_of_block_size(
    spark, monkeypatch, similarity, block_shingles
):
    monkeypatch.setattr(cells, "_BLOCK_SHINGLES", block_shingles)
    actual = jaccard_join.cluster_similar_documents(
        make_documents_df(spark, CORPUS), similarity
    ).collect()
    assert sorted(map(tuple, actual)) == reference_duplicate_clusters(
        CORPUS, similarity
    )


def test_dense_cluster_and_shared_passage_scale_linearly(spark, monkeypatch):
    near_duplicates = [
        replace_random_words(random_text(200, 1), 1, seed) for seed in range(300)
    ]
    overlapping_texts = [
        f"{random_text(150, 2)} {random_text(30 + seed % 20, seed)}"
        for seed in range(300, 599)
    ]
    overlapping_texts.append(random_text(140, 1))
    tile_dfs, original_gather = [], cells._gathered
    monkeypatch.setattr(cells, "_BLOCK_SHINGLES", 8192)
    monkeypatch.setattr(
        cells,
        "_gathered",
        lambda *args: tile_dfs.append(args[0]) or original_gather(*args),
    )
    actual = sorted(
        jaccard_join.cluster_similar_documents(
            make_documents_df(spark, near_duplicates + overlapping_texts)
        ).collect()
    )
    assert [row.component_id for row in actual] == [0] * 300 + list(range(300, 600))
    assert sum(df.count() for df in tile_dfs) < 3 * len(actual)


def test_collapsing_exact_duplicates_preserves_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(cells, "_BLOCK_SHINGLES", 8192)
    rows = jaccard_join.find_similar_pairs(make_documents_df(spark, CORPUS)).collect()
    canonical_ids = {row.a: row.b for row in rows if row.is_copy}
    expected_pairs = {
        frozenset(map(canonical_ids.get, ids, ids))
        for ids in reference_duplicate_pairs(CORPUS, Similarity())
    }
    assert all(
        shingle_set(CORPUS[a], 5) == shingle_set(CORPUS[b], 5)
        for a, b in canonical_ids.items()
    )
    assert sorted([row.a, row.b] for row in rows if not row.is_copy) == sorted(
        sorted(pair) for pair in expected_pairs if len(pair) == 2
    )


def test_deduplication_keeps_one_row_per_cluster_on_edge_cases(spark):
    long_text = random_text(30_000, 1)
    short_text = random_text(20, 2)
    expected = [
        (-4, long_text),
        (1, short_text),
        (2, None),
        (3, None),
        (None, short_text),
        (None, short_text),
    ]
    duplicates = [
        (2**62, replace_random_words(long_text, 50, 1)),
        (1, short_text),
        (5, short_text.replace("a", "A")),
    ]
    docs_df = spark.createDataFrame(duplicates + expected, DOCUMENT_SCHEMA)
    docs_df = docs_df.withColumns(
        {name: lit(0) for name in ("component_id", "row", "stays")}
    )
    deduplicated_df = jaccard_join.keep_one_per_class(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert jaccard_join.keep_one_per_class(make_documents_df(spark, [])).isEmpty()


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = [row.text for row in sorted(read_corpus(spark, sample_dir).collect())]
    for query, similarity in (
        (queries.jaccard_components, Similarity(3, 90)),
        (queries.minhash_near_duplicates, Similarity(5, 80)),
    ):
        actual = sorted(map(tuple, query(spark, sample_dir).collect()))
        assert actual == reference_duplicate_clusters(texts, similarity)


def test_minhash_lsh_clusters_edge_case_texts(spark):
    docs_df = make_documents_df(spark, CORPUS).withColumn("signature", lit(0))
    actual = sorted(map(tuple, minhash.find_near_duplicates(docs_df).collect()))
    assert actual == reference_duplicate_clusters(CORPUS, Similarity())
    assert minhash.find_near_duplicates(docs_df.limit(0)).isEmpty()


def test_minhash_estimates_full_text_jaccard_similarity(spark):
    text = random_text(400, 1)
    long_text = random_text(40_000, 2)
    pairs = [
        (text, replace_random_words(text, n_edits, 1))
        for n_edits in (0, 5, 20, 60, 400)
    ]
    pairs += [
        (
            f"{long_text} {random_text(20_000, 3)}",
            f"{long_text} {random_text(20_000, 4)}",
        ),
        (None, ""),
        (None, "x"),
    ]
    hasher = minhash.MinHash()
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    signatures_df = pairs_df.select(
        *(
            hasher.signature(pairs_df[column]).alias(column)
            for column in pairs_df.columns
        )
    )
    estimates = [
        row[0]
        for row in signatures_df.select(
            hasher.likeness(signatures_df.one, signatures_df.other)
        ).collect()
    ]
    shingle_pairs = [[shingle_set(doc_text, 5) for doc_text in pair] for pair in pairs]
    assert estimates == pytest.approx(
        [len(a & b) / len(a | b) if b else 1 for a, b in shingle_pairs], abs=0.12
    )
    assert (estimates[0], estimates[4]) == (1, 0)


def test_signature_is_independent_of_batching():
    texts = [random_text(20_000, seed) for seed in range(3)] + ["", "x"]
    hasher = minhash.MinHash()
    assert hasher.sign(pa.array(texts)).to_pylist() == [
        hasher.sign(pa.array([text]))[0].as_py() for text in texts
    ]
