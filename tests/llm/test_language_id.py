"""Tests for language identification: n-gram backoff, edge cases and held-out accuracy."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import lit

from floorpulse.llm import queries
from floorpulse.llm.corpus import read_corpus
from floorpulse.llm.language_id import predict_language, train_language_model
from floorpulse.llm.words import WHOLE_WORD_ORDER, ngram_keys
from floorpulse.session import overridden
from tests.llm.samples import make_documents_df

TRAINING_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", "The thing, the other"),
        ("de", "Die Größe die Zeitung"),
        ("de", None),
        (None, "the die die die"),
    ]
    return train_language_model(
        spark.createDataFrame(rows, TRAINING_SCHEMA), min_share=1e-3
    )


def reference_frequencies(rows, max_order):
    """Compute relative word and n-gram frequencies per language and order, without Spark."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        for word in regex.findall(r"[\p{L}\p{M}]+", (text or "").lower()):
            padded = f" {word} "
            counts[lang, WHOLE_WORD_ORDER][padded] += 1
            for order in range(1, max_order + 1):
                starts = range(len(padded) - order + 1)
                counts[lang, order].update(
                    padded[start : start + order] for start in starts
                )
    return [
        {
            "lang": lang,
            "order": order,
            "gram": ngram,
            "share": count / ngram_counts.total(),
        }
        for (lang, order), ngram_counts in counts.items()
        if lang is not None
        for ngram, count in ngram_counts.items()
    ]


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed physical plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_known_word_is_scored_by_word_frequency(model):
    assert model.languages == ["de", "en"]
    assert model.score_words(["the"])[0] == pytest.approx(
        [math.log(1e-3), math.log(2 / 4)]
    )


def test_unknown_word_backs_off_to_longest_known_ngrams(model):
    fivegram_scores, unigram_scores = model.score_words(["xthingx", "xßx"])
    # The training data has 8 English 5-grams and 26 German unigrams (8 are word boundaries).
    assert fivegram_scores == pytest.approx([math.log(1e-3), math.log(1 / 8)])
    assert unigram_scores[0] == pytest.approx(
        (2 * math.log(8 / 26) + math.log(1 / 26)) / 3
    )


@pytest.mark.parametrize(
    "max_order, min_share", [(0, 0.125), (1, 0.01), (2, 0.125), (5, 0.02)]
)
def test_model_matches_reference_frequencies_on_edge_cases(spark, max_order, min_share):
    rows = [
        *[("en", "A a aaaaaaa I the other, the thing")] * 2,
        ("de", "Größe\u2028die 𐐨𐐩x e\u0301 日本語 die"),
        ("", "o o u"),
        ("de", None),
        ("de", ""),
        ("no words", "12 €"),
        (None, "the die"),
    ]
    trained_model = train_language_model(
        spark.createDataFrame(rows, TRAINING_SCHEMA), max_order, min_share
    )
    entries = [
        entry
        for entry in reference_frequencies(rows, max_order)
        if entry["share"] > min_share
    ]
    keys = ngram_keys(pa.Table.from_pylist(entries))
    assert trained_model.languages == ["", "de", "en"]
    assert set(trained_model.keys) == set(keys.tolist())

    expected = np.full_like(trained_model.log_frequencies, min_share)
    for row_index, entry in zip(trained_model.keys.get_indexer(keys), entries):
        expected[row_index, trained_model.languages.index(entry["lang"])] = entry[
            "share"
        ]
    assert np.array_equal(trained_model.log_frequencies, np.log(expected))


def test_rare_words_are_not_reshuffled_after_counting(spark, monkeypatch):
    rare_words = ["".join(letters) for letters in product("ab", repeat=13)]
    docs_df = spark.createDataFrame([("en", " ".join(rare_words))], TRAINING_SCHEMA)
    collected_dfs = []
    original_to_arrow = type(docs_df).toArrow
    monkeypatch.setattr(
        type(docs_df),
        "toArrow",
        lambda df: collected_dfs.append(df) or original_to_arrow(df),
    )
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, spark_conf):
        train_language_model(docs_df, min_share=0.01)
    [entries_df] = collected_dfs
    assert (
        0
        < count_shuffled_rows(entries_df._jdf.queryExecution().executedPlan())
        < len(rare_words) / 4
    )


def test_predicts_from_full_text_and_returns_undetermined_without_letters(spark, model):
    cases = {
        None: "und",
        "": "und",
        "12 € — ́": "und",
        "ZEITUNGEN": "de",
        "another": "en",
        "die " * 200_000 + "the " * 400_000: "en",
    }
    docs_df = make_documents_df(spark, cases).withColumns(
        {"score": lit("old"), "lang_pred": lit(1)}
    )
    rows = sorted(predict_language(docs_df, model).collect())
    assert [row.lang_pred for row in rows] == list(cases.values())
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )


def test_training_and_prediction_handle_empty_input(spark, model):
    empty_model = train_language_model(spark.createDataFrame([], TRAINING_SCHEMA))
    assert (
        predict_language(make_documents_df(spark, ["the"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert predict_language(make_documents_df(spark, []), model).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir)
    docs_df = read_corpus(spark, sample_dir)
    held_out = predictions_df.filter("held_out").join(docs_df, "doc_id").collect()
    assert predictions_df.count() == docs_df.count() and len(held_out) > 100
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.97 * len(held_out)
