"""Toxicity scoring with a bidirectional GRU and attention over sliding windows of a text.

Each word vector is the sum of the word's embedding and its character n-gram embeddings, so unseen
spellings of a slur are still recognised. A text's score is the maximum over its windows. Labels
exist only for whole texts, so training backpropagates through each text's top-scoring window.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    inline,
    lit,
    log,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from floorpulse.llm import recurrent
from floorpulse.llm.batches import (
    expand_indices,
    map_batches,
    sizes_to_offsets,
    release_memory,
    run_starts,
    slice_batches,
    sliced_udf,
    text_or_empty,
)
from floorpulse.llm.minhash import MinHash
from floorpulse.llm.words import (
    WHOLE_WORD_ORDER,
    WordCache,
    keyed_ngrams,
    letter_words,
    ngram_keys,
    ngrams,
)
from floorpulse.sources.storage import checkpointed, write_scratch_table

WINDOW_WORDS = 128
WINDOW_STRIDE = 96

_ORDERS = (WHOLE_WORD_ORDER, 4, 5, 6, 7, 8)
_NO_WORD = -1
_PRIOR_COUNT = 10
_WINDOWS_AT_ONCE = 512
_SAMPLE_TASKS = 12  # The sample size is capped, so this is enough on any cluster.


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    Attributes:
        max_texts: Maximum number of distinct texts per label in the training sample.
        max_bytes: Maximum total bytes per label in the sample. Texts are never truncated.
        n_features: Number of words and n-grams to embed, selected by how informative they are
            about the label. All others map to a zero vector.
        n_inputs: Embedding dimension.
        n_hidden: Hidden state size per direction.
        n_steps: Number of gradient steps.
        texts_per_step: Batch size in texts, half of them toxic.
        windows_per_text: Maximum windows sampled per text at each step to find the top-scoring one.
        rate: Learning rate, which decays linearly to zero over the second half of training.
        shrinkage: Group lasso strength for the embeddings of weakly supported features.
        recurrent_decay: Weight decay for the recurrent weights.
        seed: Random seed for weight initialization and sampling.
    """

    max_texts: int = 4000
    max_bytes: int = 12_000_000
    n_features: int = 4096
    n_inputs: int = 8
    n_hidden: int = 16
    n_steps: int = 250
    texts_per_step: int = 64
    windows_per_text: int = 6
    rate: float = 0.02
    shrinkage: float = 200.0
    recurrent_decay: float = 2.0
    seed: int = 1


@dataclass
class ToxicityModel:
    """Network weights and the embedding table of known words and n-grams."""

    keys: pd.Index
    embeddings: np.ndarray
    weights: recurrent.Weights

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum window probability, or 0 if the text has no letters."""
        words, offsets = letter_words(texts)
        vectors, word_ids = self._cache.vectors(words, self.embeddings.shape[1])
        windows, text_idx = overlapping_windows(word_ids, offsets)
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores, text_idx, recurrent.sigmoid(self.logits(vectors, windows))
        )
        return pa.array(scores)

    def logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute one logit per window, where ``windows`` holds indices into word ``vectors``."""
        window_logits = np.empty(len(windows))
        for start in range(0, len(windows), _WINDOWS_AT_ONCE):
            batch = slice(start, start + _WINDOWS_AT_ONCE)
            window_logits[batch] = recurrent.logits(
                self.weights, *_build_inputs(vectors, windows[batch])
            )
        return window_logits

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and embedding row of each known feature, sorted by word index."""
        matches = []
        for word_idx, keys in keyed_ngrams(words, _ORDERS):
            feature_ids = self.keys.get_indexer(keys)
            matches.append((word_idx[feature_ids >= 0], feature_ids[feature_ids >= 0]))
        word_idx, feature_ids = map(np.concatenate, zip(*matches))
        sort_idx = word_idx.argsort(kind="stable")
        return word_idx[sort_idx], feature_ids[sort_idx]

    @cached_property
    def _cache(self) -> WordCache:
        def embed(words: list[str]) -> Iterator[bytes]:
            word_idx, feature_ids = self.features(words)
            return map(
                np.ndarray.tobytes,
                _sum_by_group(self.embeddings[feature_ids], word_idx, len(words)),
            )

        return WordCache(embed)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity model on the documents whose ``toxic`` label is 0 or 1.

    Other labels are ignored, and a document with both counts as toxic. If either class is missing,
    the model predicts the only label seen (or 0 if none) for every text that contains a letter.
    """
    sample = _sample_training_examples(docs, labels, config)
    model = fit(
        sample.orderBy("order").toArrow(),
        _select_informative_features(sample, config),
        config,
    )
    release_memory()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, based only on the full ``text``.

    Null texts and texts without letters score 0. Rows are scored independently. An existing
    ``score`` column is overwritten, and all other columns pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = sliced_udf(lambda texts: broadcast_model.value.score(texts), "double")
    return docs.withColumn("score", score_udf(text_or_empty()))


def fit(
    examples: pa.Table, features: pa.Table, config: TrainingConfig
) -> ToxicityModel:
    """Fit the network on ``text`` and ``toxic``, initialized from ``_select_informative_features``."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((len(features), config.n_inputs), np.float32)
    embeddings[:, 0] = features["leaning"].to_numpy()
    weights = recurrent.init_weights(config.n_inputs, config.n_hidden, rng)
    model = ToxicityModel(pd.Index(ngram_keys(features)), embeddings, weights)

    corpus = _TrainingExamples(examples, model)
    # Split the weight across co-occurring features so that a spurious n-gram has little effect.
    embeddings /= corpus.mean_company(len(features))[:, None]
    indices_by_label = [
        np.flatnonzero((corpus.labels == x) & (corpus.n_windows > 0)) for x in (0, 1)
    ]
    if not (len(features) and all(map(len, indices_by_label))):
        weights.output[:] = 0
        weights.output_bias[:] = (
            10 if len(indices_by_label[1]) and not len(indices_by_label[0]) else -10
        )
        return model

    # Each step shrinks the embedding norms, penalizing the least significant features the most.
    penalties = config.shrinkage / (1 + features["surprise"].to_numpy()[:, None]) ** 2
    optimizer = recurrent.AdamOptimizer([embeddings, *weights])
    for step in range(config.n_steps):
        batch_ids = np.concatenate(
            [rng.choice(x, config.texts_per_step // 2) for x in indices_by_label]
        )
        windows, text_idx = corpus.draw_windows(batch_ids, config.windows_per_text, rng)
        windows, word_idx, feature_ids = corpus.renumbered(windows)
        vectors = _sum_by_group(embeddings[feature_ids], word_idx, windows.max() + 1)
        sort_idx = np.lexsort((-model.logits(vectors, windows), text_idx))
        top_windows = windows[sort_idx[run_starts(text_idx)]]
        d_weights, d_inputs = recurrent.compute_gradients(
            weights, *_build_inputs(vectors, top_windows), corpus.labels[batch_ids]
        )
        is_word = top_windows != _NO_WORD
        d_vectors = _sum_by_group(
            d_inputs.transpose(2, 0, 1)[is_word], top_windows[is_word], len(vectors)
        )
        learning_rate = config.rate * min(1, 2 * (1 - step / config.n_steps))
        optimizer.step(
            [
                _sum_by_group(d_vectors[word_idx], feature_ids, len(embeddings)),
                *d_weights,
            ],
            learning_rate,
        )
        norms = np.linalg.norm(embeddings, axis=1, keepdims=True)
        embeddings *= np.maximum(1 - learning_rate * penalties / (norms + 1e-9), 0)
        # Large recurrent weights could saturate the hidden state and cause false positives long
        # after harmless words.
        weights.recurrent[:] *= 1 - learning_rate * config.recurrent_decay
    return model


def overlapping_windows(
    word_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows covering every text's word ids, and each window's text index.

    The last window is aligned to the end of its text. Only texts shorter than a window are padded.
    """
    n_words = np.diff(offsets)
    last_start = np.maximum(n_words - WINDOW_WORDS, 0)
    text_idx, window_idx = expand_indices(
        -(-last_start // WINDOW_STRIDE) + (n_words > 0)
    )
    starts = offsets[text_idx] + np.minimum(
        window_idx * WINDOW_STRIDE, last_start[text_idx]
    )
    positions = starts[:, None] + np.arange(WINDOW_WORDS)
    is_word = positions < offsets[text_idx + 1, None]
    return np.where(is_word, word_ids.take(positions, mode="clip"), _NO_WORD), text_idx


class _TrainingExamples:
    """Precomputed windows and word features for the training texts."""

    def __init__(self, examples: pa.Table, model: ToxicityModel):
        empty, word_id_offset = np.empty(0, np.int32), 0
        parts = [(empty.reshape(0, WINDOW_WORDS), empty, empty, empty)]
        for batch in slice_batches(examples.to_batches(), "text"):
            words, offsets = letter_words(batch["text"])
            encoded = words.dictionary_encode()
            windows, text_idx = overlapping_windows(
                encoded.indices.to_numpy() + word_id_offset, offsets
            )
            word_idx, feature_ids = model.features(encoded.dictionary.to_pylist())
            n_windows = np.bincount(text_idx, minlength=len(batch))
            n_features = np.bincount(word_idx, minlength=len(encoded.dictionary))
            parts.append(
                [
                    part.astype(np.int32)
                    for part in (windows, n_windows, n_features, feature_ids)
                ]
            )
            word_id_offset += len(n_features)
        columns = map(np.concatenate, zip(*parts))
        self._windows, self.n_windows, self._n_features, self._rows = columns
        self._first_window = sizes_to_offsets(self.n_windows)
        self._first_feature = sizes_to_offsets(self._n_features)
        self.labels = examples["toxic"].to_numpy().astype(np.float32)

    def mean_company(self, n_embeddings: int) -> np.ndarray:
        """Return, for each feature, the mean feature count of the words that contain it."""
        cooccurrences = np.bincount(
            self._rows, self._n_features.repeat(self._n_features), n_embeddings
        )
        return np.maximum(cooccurrences, 1) / np.maximum(
            np.bincount(self._rows, minlength=n_embeddings), 1
        )

    def draw_windows(
        self, text_ids: np.ndarray, max_windows: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample up to ``max_windows`` evenly spaced windows per text, with their text indices."""
        n_available = self.n_windows[text_ids]
        n_sampled = np.minimum(n_available, max_windows)
        text_idx, sample_idx = expand_indices(n_sampled)
        window_idx = (
            sample_idx * n_available[text_idx] + rng.integers(n_available)[text_idx]
        ) // n_sampled[text_idx]
        return (
            self._windows[self._first_window[text_ids][text_idx] + window_idx],
            text_idx,
        )

    def renumbered(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the windows with word ids reindexed from 0, and the features of those words."""
        is_word = windows != _NO_WORD
        reindexed = windows.copy()
        word_ids, reindexed[is_word] = np.unique(windows[is_word], return_inverse=True)
        word_idx, position = expand_indices(self._n_features[word_ids])
        return (
            reindexed,
            word_idx,
            self._rows[self._first_feature[word_ids][word_idx] + position],
        )


def _build_inputs(
    vectors: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_word = windows.T != _NO_WORD
    inputs = vectors.take(windows.T, axis=0).transpose(0, 2, 1)
    return np.multiply(inputs, is_word[:, None], order="C"), is_word


def _sum_by_group(rows: np.ndarray, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    sums = [np.bincount(group_ids, column, n_groups) for column in rows.T]
    return np.column_stack(sums).astype(np.float32)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample training examples with ``text``, a ``toxic`` label and a pseudorandom ``order``."""
    toxic, order = col("toxic"), col("order")
    sampled_labels = broadcast(_sample_labels_by_class(docs, labels, config.max_texts))
    # Drop near-duplicates, which would make every word of one toxic text look informative.
    signature = MinHash(permutations=1).signature(col("text"))
    texts = write_scratch_table(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(sampled_labels, "doc_id")
        .where(octet_length("text") <= config.max_bytes)
        .groupBy(xxhash64(signature, toxic).alias("order"), toxic)
        .agg(F.min("text").alias("text")),
        "toxicity-sample",
    )
    within_limits = lit(False)
    for label in (0, 1):
        sizes = texts.where(toxic == label).select(order, octet_length("text"))
        candidates = sizes.orderBy(order).take(config.max_texts)
        if n_selected := bisect_right(
            [*accumulate(size for _, size in candidates)], config.max_bytes
        ):
            within_limits |= (toxic == label) & (
                order <= candidates[n_selected - 1].order
            )
    return texts.where(within_limits)


def _sample_labels_by_class(
    docs: DataFrame, labels: DataFrame, n_per_class: int
) -> DataFrame:
    """Sample about ``n_per_class`` labelled documents per class by hashing ``doc_id``."""
    labelled = checkpointed(
        labels.select("doc_id", col("toxic").cast("int"))
        .where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    counts = dict(labelled.groupBy("toxic").count().collect())
    class_size = when(col("toxic") == 1, counts.get(1, 1)).otherwise(counts.get(0, 1))
    return labelled.where(pmod(xxhash64("doc_id"), class_size) < n_per_class).limit(
        3 * n_per_class
    )


def _select_informative_features(sample: DataFrame, config: TrainingConfig) -> pa.Table:
    """Select the top words and n-grams by log-likelihood ratio (``surprise``).

    ``leaning`` is the smoothed log ratio of a feature's toxic to non-toxic frequency.
    """
    repartitioned = sample.repartition(_SAMPLE_TASKS)
    counts = write_scratch_table(
        map_batches(repartitioned, _count_words, "word string, toxic long, total long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total")),
        "toxicity-counts",
    )
    toxic, total = col("toxic"), col("total")
    toxic_sum, total_sum = counts.agg(F.sum(toxic), F.sum(total)).first()
    toxic_rate = ((toxic_sum or 0) + 1) / ((total_sum or 0) + 2)
    log_likelihood_ratio = sum(
        when(
            observed > 0, observed * log(observed / (total * expected_rate))
        ).otherwise(0)
        for observed, expected_rate in (
            (toxic, toxic_rate),
            (total - toxic, 1 - toxic_rate),
        )
    )
    log_count_ratio = log(
        (toxic / toxic_rate + _PRIOR_COUNT)
        / ((total - toxic) / (1 - toxic_rate) + _PRIOR_COUNT)
    )
    return (
        counts.select(toxic, total, inline(ngrams(col("word"), _ORDERS)))
        .groupBy("order", "gram")
        .agg(F.sum(toxic).alias("toxic"), F.sum(total).alias("total"))
        .coalesce(_SAMPLE_TASKS)
        .orderBy(log_likelihood_ratio.desc(), "order", "gram")
        .limit(config.n_features)
        .select(
            "order",
            "gram",
            log_count_ratio.alias("leaning"),
            log_likelihood_ratio.alias("surprise"),
        )
        .toArrow()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield each word's toxic and total document frequency, per batch."""
    for batch in slice_batches(batches, "text"):
        words, offsets = letter_words(batch["text"])
        text_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
        occurrences = pa.table(
            {"word": words, "text": text_idx, "toxic": batch["toxic"].take(text_idx)}
        )
        deduplicated = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([])
        counts = deduplicated.group_by("word", use_threads=False).aggregate(
            [("toxic", "sum"), ("toxic", "count")]
        )
        yield [column.combine_chunks() for column in counts.columns]
