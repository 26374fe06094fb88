"""Tests that token chunks match the tokenizer's output and are each packed exactly once."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, create_map, lit, when
from tokenizers import Tokenizer

from floorpulse.llm import packing, queries
from floorpulse.llm.corpus import read_corpus
from floorpulse.llm.tokens import serialize_ids, tokenize_into_pieces, vocabulary_path
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
)


def reference_chunks(rows, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), serialize_ids(chunk)


def count_gapless_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_reference_tokenizer(spark, vocabulary):
    rng = random.Random(1)
    fragments = [
        *"aSst'.,<|1 \n\0\x1c\x85\u0301\u0338İΣ",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fuzzed_texts = ["".join(rng.choices(fragments, k=8)) for _ in range(3000)]
    texts = [*EDGE_CASE_TEXTS, *fuzzed_texts, random_text(500, 1), "a " * 15, "a " * 16]
    chunks_df = tokenize_into_pieces(
        make_documents_df(spark, texts), vocabulary_path(vocabulary), 1, 16
    )
    assert sorted(map(tuple, chunks_df.collect())) == [
        *reference_chunks(enumerate(texts), vocabulary, 16)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_best_fit_subset_is_optimal(lengths, capacity):
    best_subset = packing.find_best_fit_subset(
        sorted(set(lengths)), Counter(lengths), capacity
    )
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert best_subset <= Counter(lengths)
    assert sum(best_subset.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_bin_plan_uses_fewer_bins_than_greedy_packing():
    # Greedy packing pairs 5 with 4 and needs three bins per set of lengths (5, 4, 3, 3, 3, 2).
    patterns = packing.plan_bins({5: 10**9, 4: 10**9, 3: 3 * 10**9, 2: 10**9}, 10)
    assert sum(pattern.n_bins for pattern in patterns) == 2 * 10**9


def test_packs_skewed_lengths_deterministically_across_salts(spark):
    length = when(col("id") % 2 == 0, 7).otherwise(col("id") % 50 + 1)
    chunks_df = spark.range(600).withColumns({"length": length, "offset": lit("old")})
    chunks_df = chunks_df.withColumns(
        {name: lit(name) for name in ("rank", "salt", "row")}
    )
    chunks_df = chunks_df.withColumn("tags", create_map(lit("kind"), "id"))
    packed_rows = sorted(packing.pack_pieces(chunks_df, 50).collect())
    assert [(row.id, row.rank, row.salt) for row in packed_rows] == [
        (index, "rank", "salt") for index in range(600)
    ]
    assert (
        count_gapless_sequences(packed_rows, 50)
        <= 1.04 * sum(row.length for row in packed_rows) / 50
    )
    assert (
        sorted(packing.pack_pieces(chunks_df.repartition(3), 50).collect())
        == packed_rows
    )


def test_chunks_with_invalid_lengths_are_unassigned(spark):
    chunks_df = spark.createDataFrame([(None,), (0,), (11,), (10,)], "length int")
    assert dict(
        packing.pack_pieces(chunks_df, 10).select("length", "offset").collect()
    ) == {
        None: None,
        0: None,
        11: None,
        10: 0,
    }
    assert queries.tokenize_and_pack(make_documents_df(spark, [])).isEmpty()


def test_sequences_include_duplicate_and_null_id_documents(spark):
    rows = [(1, random_text(30, 1))] * 2 + [(None, random_text(5, 2)), (2, None)]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumn("ids", lit(0))
    chunks_df = tokenize_into_pieces(
        docs_df, vocabulary_path(queries.PACKING_VOCABULARY), 1, 64
    )
    unpacked = [
        sequence.ids[4 * start : end and 4 * end]
        for sequence in packing.assemble_sequences(
            packing.pack_pieces(chunks_df, 64)
        ).collect()
        for start, end in zip(sequence.offsets, [*sequence.offsets[1:], None])
    ]
    expected = reference_chunks(rows, queries.PACKING_VOCABULARY, 64)
    assert sorted(unpacked) == sorted(chunk[-1] for chunk in expected)


def test_sample_packing_is_near_optimal(spark, sample_dir):
    packed_rows = queries.pack_documents(spark, sample_dir).collect()
    rows = read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    expected = reference_chunks(rows, queries.PACKING_VOCABULARY, 4096)
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in expected
    )
    assert (
        count_gapless_sequences(packed_rows, 4096)
        <= sum(row.length for row in packed_rows) / 4096 + 2
    )
