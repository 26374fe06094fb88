"""Test the toxicity classifier. The insults in these tests are made-up words."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from floorpulse.llm import queries, recurrent, toxicity
from floorpulse.llm.corpus import read_corpus
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, random_text

LABEL_SCHEMA = "doc_id long, toxic int"
FAST_TRAINING_CONFIG = toxicity.TrainingConfig(n_steps=80)


def make_toxic_text(seed, suffix=""):
    return f"{random_text(20, seed)} zorblat{suffix or random_text(1, -seed)} {random_text(20, seed + 10_000)}"


def get_toxicity_scores(spark, model, texts):
    docs_df = make_documents_df(spark, texts).withColumn("score", lit("old"))
    return [
        row.score for row in sorted(toxicity.score_toxicity(docs_df, model).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(seed) if seed % 4 == 0 else random_text(40 + seed, seed)
        for seed in range(400)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(400)]
    labels += [(0, 1), (1, None), (2, 7), (None, 1), (400, 1), (999, 1)]
    docs_df = make_documents_df(spark, [*texts, None]).withColumn("toxic", lit("clash"))
    return toxicity.train_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), FAST_TRAINING_CONFIG
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [param.shape for param in recurrent.init_weights(3, 2, rng)]
    weights = recurrent.Weights(*(rng.normal(size=shape) for shape in shapes))
    inputs = rng.normal(size=(5, 3, 2))
    labels = np.array([0.0, 1.0])
    sequence_mask = np.arange(5)[:, None] < [5, 3]

    def compute_loss():
        logits = recurrent.logits(weights, inputs, sequence_mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    d_weights, d_inputs = recurrent.compute_gradients(
        weights, inputs, sequence_mask, labels
    )
    for values, gradients in zip([*weights, inputs], [*d_weights, d_inputs]):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_windows_overlap_and_cover_every_word():
    word_counts = [0, 1, 128, 129, 224, 1000]
    offsets = np.cumsum([0, *word_counts])
    windows, text_indices = toxicity.overlapping_windows(
        np.arange(offsets[-1]), offsets
    )
    assert np.bincount(text_indices).tolist() == [0, 1, 1, 2, 2, 11]
    for index in range(len(word_counts)):
        text_windows = windows[text_indices == index]
        assert set(text_windows[text_windows >= 0]) == set(
            range(*offsets[index : index + 2])
        )
        assert (text_windows[:-1, -1] - text_windows[1:, 0] >= 31).all()


def test_detects_unseen_spelling_at_either_end_of_long_text(spark, model):
    long_text = random_text(30_000, 5000)
    insult = make_toxic_text(5001, "QQQ")
    clean_score, *toxic_scores = get_toxicity_scores(
        spark, model, [long_text, f"{insult} {long_text}", f"{long_text} {insult}"]
    )
    assert clean_score < 0.5 < min(toxic_scores)


def test_edge_case_rows_are_scored_independently(spark, model):
    scores = get_toxicity_scores(spark, model, EDGE_CASE_TEXTS * 2)
    assert scores[:3] == [0, 0, 0] and all(0 <= score < 0.5 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :], abs=1e-6
    )
    assert get_toxicity_scores(spark, model, []) == []


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    texts = ["x" * (1000 if n % 2 else 10) + f" {n:04}" for n in range(1000)]
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(1000)], LABEL_SCHEMA)
    monkeypatch.setattr(
        toxicity, "fit", lambda examples, *_: examples["toxic"].to_numpy()
    )
    config = toxicity.TrainingConfig(max_texts=50, max_bytes=10_100)
    n_short, n_long = np.bincount(
        toxicity.train_toxicity_model(
            make_documents_df(spark, texts), labels_df, config
        )
    )
    assert 30 < n_short <= 50 and n_long == 10


@pytest.mark.parametrize("labels, expected", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_single_class_or_empty_labels_produce_constant_model(spark, labels, expected):
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA)
    constant_model = toxicity.train_toxicity_model(
        make_documents_df(spark, ["some words"]), labels_df, FAST_TRAINING_CONFIG
    )
    assert get_toxicity_scores(spark, constant_model, ["other"]) == pytest.approx(
        [expected], abs=1e-3
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_set(
    spark, large_sample_dir
):
    held_out_df = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    rows = held_out_df.join(
        read_corpus(spark, large_sample_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.02
