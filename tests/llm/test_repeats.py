"""Test suffix arrays and repeated-passage removal against brute-force implementations."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, sha2, when

from floorpulse.llm import queries
from floorpulse.llm.corpus import read_corpus
from floorpulse.llm.repeats import (
    text_bytes_outside_spans,
    mark_repeats,
    remove_repeats,
)
from floorpulse.llm.suffix_array import build_suffix_array
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
)


def reference_remove_repeats(texts, window_size):
    """Yield the removed spans and remaining bytes of each text by counting every byte window."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(c[i : i + window_size]) for i in range(len(c) - window_size + 1)]
        for c in encoded_texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for content, doc_hashes in zip(encoded_texts, window_hashes):
        removed = np.zeros(len(content), bool)
        for offset, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removed[offset : offset + window_size] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield list(map(tuple, spans.tolist())), np.frombuffer(content, np.uint8)[
            ~removed
        ].tobytes()


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.binary(max_size=60) | st.text("ab\0", max_size=60).map(str.encode),
    st.integers(1, 5),
)
def test_suffix_array_matches_naive_sort(pattern, repeats):
    text = pattern * repeats + pattern[::2]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_suffix_array_sorts_long_repetitive_text():
    shorter, longer = "a", "ab"
    while len(longer) < 20_000:
        shorter, longer = longer, longer + shorter
    text = np.frombuffer((random_text(3000, 1) * 3 + longer).encode(), np.uint8)
    suffix_array = build_suffix_array(text)
    rank = np.append(suffix_array.argsort(), -1)
    keys = text[suffix_array].astype(int) * len(rank) + rank[suffix_array + 1]
    assert sorted(suffix_array) == list(range(len(text))) and (np.diff(keys) > 0).all()


@pytest.mark.parametrize(
    "size, part_bytes", [(40, 1 << 20), (40, 300), (16, 2000), (400, 2000)]
)
def test_removes_exactly_the_repeated_bytes_regardless_of_partitioning(
    spark, size, part_bytes
):
    rng = random.Random(size)
    passage = random_text(150, 1)
    ascii_text = random_text(200, 2).replace("é", "e")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(9, seed)} {passage} {random_text(9, -seed)}"
            for seed in range(10, 40)
        ),
        *(replace_random_words(passage, seed % 3, seed // 2) for seed in range(20)),
        *(f"{n}{ascii_text[:size]}{n}{ascii_text[-size + 1 :]}{n}" for n in range(2)),
        *("".join(rng.choices("ab", [9, 1], k=200)) for _ in range(10)),
        *(
            "b" * size,
            "c" * (size + 1),
            ("de" * size)[: size + 2],
            ("fg" * size)[: size + 1],
        ),
        *("h" * (size - 1), "h" * (size - 1)),
        random_text(80, 3) * 2,
        random_text(12_000, 4) + passage + random_text(100, 5),
    ]
    marked_df = mark_repeats(make_documents_df(spark, texts), size, part_bytes)
    actual = sorted(
        marked_df.select(
            "doc_id", "repeats", text_bytes_outside_spans(col("repeats"))
        ).collect()
    )
    assert [row[1:] for row in actual] == list(reference_remove_repeats(texts, size))


def test_marks_every_occurrence_of_high_frequency_passage(spark):
    passage, id_col = random_text(12, 1), col("id")
    id_hash = sha2(id_col.cast("string"), 256)
    text_col = when(id_col % 3 > 0, concat(lit(passage), id_hash)).otherwise(id_hash)
    docs_df = spark.range(12_000).select(id_col.alias("doc_id"), text_col.alias("text"))
    actual = sorted(mark_repeats(docs_df, 40, 50_000).collect())
    expected = reference_remove_repeats([row.text for row in actual], 40)
    assert [row.repeats for row in actual] == [spans for spans, _ in expected]


def test_long_periodic_text_is_searched_in_chunks(spark):
    [row] = mark_repeats(
        make_documents_df(spark, ["<" + "ab" * 3_000_000 + ">"]), 400
    ).collect()
    assert row.repeats == [(1, 6_000_001)]


def test_removal_preserves_utf8_boundaries_and_handles_edge_cases(spark):
    shared_text = random_text(20, 1)
    duplicate_text = random_text(20, 2)
    unique_text = random_text(20, 3)
    cases = [
        (1, f"ä{shared_text}ö", "äö"),
        (1, f"Ĥ{shared_text}ü", "Ĥü"),
        (2, duplicate_text, ""),
        (2, duplicate_text, ""),
        (None, f"<{shared_text}>", "<>"),
        (None, unique_text, unique_text),
        (3, None, None),
    ]
    docs_df = spark.createDataFrame(cases, f"{DOCUMENT_SCHEMA}, bytes string")
    docs_df = docs_df.withColumns({"repeats": lit(1), "row": lit(2), "start": lit(3)})
    actual = remove_repeats(docs_df, 40).collect()
    assert len(actual) == len(cases) and all(row.text == row.bytes for row in actual)
    assert mark_repeats(make_documents_df(spark, []), 40).isEmpty()


def test_repeated_passages_query_matches_reference_on_sample(spark, sample_dir):
    docs = sorted(read_corpus(spark, sample_dir).collect())
    expected = [
        (
            doc.doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc, (spans, remaining) in zip(
            docs, reference_remove_repeats([doc.text for doc in docs], 400)
        )
        for size in [len(doc.text.encode())]
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, sample_dir).collect()))
        == expected
    )
