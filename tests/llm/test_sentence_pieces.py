"""Test that encoding and decoding match the sentencepiece library."""

import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from floorpulse.llm import queries, sentence_pieces
from floorpulse.llm.corpus import read_corpus
from floorpulse.llm.tokens import serialize_ids, vocabulary_path
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, random_text


@pytest.fixture(scope="module")
def model_file():
    return vocabulary_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file, add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def model(model_file):
    return sentence_pieces.PieceModel(Path(model_file).read_bytes())


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert sentence_pieces.merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert sentence_pieces.merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert sentence_pieces.merge_symbols("abc", {"ab": 2, "bc": 1, "abc": 3}) == ["abc"]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \n▁the.r"), min_size=1, max_size=4))
def test_round_trip_matches_library_for_arbitrary_text(model, library, texts):
    expected = [
        {"ids": serialize_ids(ids), "decoded": library.decode(ids)}
        for ids in library.encode(texts)
    ]
    assert model.round_trip(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 31_999) | st.integers(0, 262) | st.sampled_from([1, 198, 172])
    )
)
@example([197, 1, 131])
def test_decode_matches_library_for_arbitrary_ids(model, library, ids):
    rows = pa.array([serialize_ids([1]), serialize_ids(ids)])
    assert model.decode(rows).to_pylist() == ["", library.decode(ids) or ""]


def test_encode_raises_on_mismatch_with_library(model_file, monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda chunk, costs: list(chunk)
    )
    with pytest.raises(ValueError, match="differs"):
        sentence_pieces.PieceModel(Path(model_file).read_bytes()).encode(
            pa.array(["", "the"])
        )


def test_encode_and_decode_handle_edge_cases(spark, model_file, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(20_000, 1)]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"ids": lit(1), "decoded": lit(2)}
    )
    result_df = sentence_pieces.decode(
        sentence_pieces.encode(docs_df, model_file), model_file
    )
    expected = library.encode([text or "" for text in texts])
    assert [(row.ids, row.decoded) for row in sorted(result_df.collect())] == [
        (serialize_ids(ids), library.decode(ids)) for ids in expected
    ]
    assert sentence_pieces.round_trip(
        make_documents_df(spark, []), model_file
    ).isEmpty()


def test_sample_digests_match_library(spark, sample_dir, library):
    def compute_expected_digests(doc):
        ids = library.encode(doc.text or "")
        contents = serialize_ids(ids), library.decode(ids).encode()
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(part).hexdigest() for part in contents),
        )

    actual = queries.sentence_piece_digests(spark, sample_dir).collect()
    docs = read_corpus(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(map(compute_expected_digests, docs))
