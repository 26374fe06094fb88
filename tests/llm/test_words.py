"""Test the vectorised text helpers against plain Python implementations."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from floorpulse.llm import words
from floorpulse.llm.batches import bounded_ranges, iter_groups
from tests.llm.samples import EDGE_CASE_TEXTS, shingle_set

TEXTS = st.lists(st.text(" \t\n\x00aAbé—1", max_size=40), max_size=6)


def split_by_offsets(values, offsets):
    return [list(values[start:end]) for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenizers_respect_text_boundaries(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    for tokenize, pattern, normalize_case in (
        (words.spaced_words, r"[^ \t\n]+", str),
        (words.letter_words, r"\p{L}+", str.lower),
    ):
        tokens, offsets = tokenize(sliced)
        expected = [regex.findall(pattern, normalize_case(text)) for text in texts]
        assert split_by_offsets(tokens.to_pylist(), offsets) == expected


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_intersection_sizes_match_reference(texts, width):
    hashed_sets = split_by_offsets(
        *words.shingle_sets(pa.array(texts, pa.string()), width)
    )
    reference_sets = [shingle_set(text, width) for text in texts]
    assert all(hashes == sorted(set(hashes)) for hashes in hashed_sets)
    assert [len({*a} & {*b}) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_similar_strings_have_distinct_hashes():
    strings = ["a" * n for n in range(1, 40)] + ["\0" * n for n in range(1, 40)]
    strings += ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8, "\0a", "a\0"]
    assert len(set(words.hash_strings(pa.array(strings)))) == len(strings)


def test_spark_and_numpy_ngrams_match(spark):
    tokens = words.letter_words(pa.array(filter(None, EDGE_CASE_TEXTS)))[
        0
    ].to_pylist() + ["𐐨𐐩x"]
    orders = [words.WHOLE_WORD_ORDER, 1, 3, 6]
    words_df = spark.createDataFrame([(word,) for word in tokens], "word string")
    spark_keys = words.ngram_keys(
        words_df.select(inline(words.ngrams(words_df.word, orders))).toArrow()
    )
    numpy_keys = np.concatenate(
        [keys for _, keys in words.keyed_ngrams(tokens, orders)]
    )
    assert sorted(spark_keys) == sorted(numpy_keys)


def test_word_cache_returns_correct_results_when_full():
    cache = words.WordCache(
        lambda uncached_words: [word.upper().encode() for word in uncached_words],
        capacity=2,
    )
    for text in ("a b c d", "d e a", "a a f b"):
        joined = cache.joined(*words.spaced_words(pa.array([text, ""])))
        assert joined.to_pylist() == [text.upper().replace(" ", "").encode(), b""]


def test_ranges_are_bounded_and_groups_span_batches():
    assert list(bounded_ranges(np.array([2, 2, 9, 0, 4]), 4)) == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [], [2], [2, 3])]
    assert [len(group) for group in iter_groups(batches, ["key"])] == [1, 3, 1]
