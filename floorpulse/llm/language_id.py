"""Word-based language identification with backoff to progressively shorter character n-grams.

Follows Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). Spark counts words and n-grams over all training documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    explode,
    greatest,
    inline,
    least,
    left,
    lit,
    sequence,
    when,
)

from floorpulse.llm.batches import map_batches, slice_batches, sliced_udf, text_or_empty
from floorpulse.llm.words import (
    WHOLE_WORD_ORDER,
    WordCache,
    keyed_ngrams,
    letter_words,
    ngram_keys,
    ngrams,
)
from floorpulse.sources.storage import write_scratch_table

UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams, with one row per key and one column per language."""

    languages: list[str]
    orders: tuple[int, ...]
    keys: pd.Index
    log_frequencies: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            means = self._mean_log_frequencies(texts)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            likelihood_ratios = np.exp(means - means.max(axis=1, keepdims=True))
            label_indices[has_letter] = means.argmax(axis=1)[has_letter]
            scores[has_letter] = 1 / likelihood_ratios.sum(axis=1)[has_letter]
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def score_words(self, words: list[str]) -> np.ndarray:
        """Return each word's log frequency per language.

        Out-of-vocabulary words back off to the mean over their longest known n-grams.
        """
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        unscored = np.arange(len(words))
        for order in self.orders:
            word_indices, keys = next(
                keyed_ngrams([words[index] for index in unscored], [order])
            )
            row_indices = self.keys.get_indexer(keys)
            word_indices = word_indices[row_indices >= 0]
            row_indices = row_indices[row_indices >= 0]
            scores[unscored] = _mean_by_group(
                self.log_frequencies, row_indices, word_indices, len(unscored)
            )
            unscored = np.delete(unscored, word_indices)
        return scores

    def _mean_log_frequencies(self, texts: pa.Array) -> np.ndarray:
        words, offsets = letter_words(texts)
        scores, row_indices = self._cache.vectors(words, len(self.languages))
        return _mean_by_group(
            scores,
            row_indices,
            np.repeat(np.arange(len(texts)), np.diff(offsets)),
            len(texts),
        )

    @cached_property
    def _cache(self) -> WordCache:
        capacity = 8_000_000 // (len(self.languages) + 16)
        return WordCache(
            lambda words: map(np.ndarray.tobytes, self.score_words(words)), capacity
        )


def train_language_model(
    docs: DataFrame, max_order: int = 5, min_share: float = 2e-6
) -> LanguageModel:
    """Train on the ``text`` of every row with a non-null ``lang``, without deduplicating rows.

    ``min_share`` is the relative frequency assigned to features unseen in a language, and so is
    also the floor for all frequencies. Only features above it are stored: fewer than
    ``1 / min_share`` per language and order, which bounds model size regardless of corpus size.
    """
    orders = (WHOLE_WORD_ORDER, *range(max_order, 0, -1))
    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    word_counts = write_scratch_table(
        map_batches(labelled, _count_words, "lang string, word string, count long")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count")),
        "language-counts",
    )
    features = _select_frequent_features(word_counts, max_order, min_share).toArrow()
    languages = sorted(features["lang"].unique().to_pylist())
    keys, row_indices = np.unique(ngram_keys(features), return_inverse=True)
    column_indices = pc.index_in(
        features["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    frequencies = np.full((len(keys), len(languages)), min_share, np.float32)
    frequencies[row_indices, column_indices] = features["share"].to_numpy()
    return LanguageModel(languages, orders, pd.Index(keys), np.log(frequencies))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, using the full ``text`` as the only input.

    Predicts the language with the highest mean log frequency per word, breaking ties by name.
    The score is the softmax of these means, so mixed-language texts score low. Texts that are
    null or contain no letters get ``und`` with score 0, as do all texts if the model is empty.
    Existing columns with the output names are replaced; other columns pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = sliced_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return docs.withColumn("score", predict_udf(text_or_empty())).withColumns(
        {"lang_pred": col("score.lang_pred"), "score": col("score.score")}
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in slice_batches(batches, "text"):
        for language in batch["lang"].unique():
            words, _ = letter_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            distinct_words, counts = words.value_counts().flatten()
            yield [pa.repeat(language, len(distinct_words)), distinct_words, counts]


def _select_frequent_features(
    word_counts: DataFrame, max_order: int, min_share: float
) -> DataFrame:
    """Return the words and n-grams whose relative frequency (``share``) exceeds ``min_share``.

    Only the longest n-grams are extracted from words; shorter ones are derived as their prefixes.
    Words are right-padded with spaces so that a full-length n-gram starts at every character.
    """
    order = col("order")
    gram = col("gram")
    count = col("count")
    is_word = order == WHOLE_WORD_ORDER
    padding = " " * (max_order - 1)
    # Safe to broadcast: one row per language, regardless of corpus size.
    totals = broadcast(_totals_by_order(word_counts, max_order))

    features = ngrams(
        concat("word", lit(padding)), sorted({WHOLE_WORD_ORDER, max_order})
    )
    max_order_counts = (
        word_counts.join(totals, "lang")
        .withColumn("is_rare", count / col("totals")[WHOLE_WORD_ORDER] <= min_share)
        .select("lang", "count", "is_rare", inline(features))
        # Word counts are already final, so drop rare words before the shuffle.
        .where(~(is_word & col("is_rare")))
        .groupBy("lang", "order", "gram")
        .agg(F.sum(count).alias("count"))
    )
    length = when(is_word, F.length(gram) - len(padding)).otherwise(order)
    feature_counts = (
        max_order_counts.withColumn(
            "order", explode(sequence(least(order, lit(1)), order))
        )
        .withColumn("gram", left(gram, length))
        # One trailing space marks the word boundary; a second is padding.
        .where(~gram.endswith("  "))
        .groupBy("lang", "order", "gram")
        .agg(F.sum(count).alias("count"))
    )
    return (
        feature_counts.join(totals, "lang")
        .select("lang", "order", "gram", (count / col("totals")[order]).alias("share"))
        .where(col("share") > min_share)
    )


def _totals_by_order(word_counts: DataFrame, max_order: int) -> DataFrame:
    """Return total word and n-gram counts per language, as an array indexed by order."""
    count = col("count")
    padded_length = F.length("word") + 2
    ngram_totals = [
        F.sum(count * greatest(padded_length - order + 1, lit(0)))
        for order in range(1, max_order + 1)
    ]
    return word_counts.groupBy("lang").agg(
        array(F.sum(count), *ngram_totals).alias("totals")
    )


def _mean_by_group(
    table: np.ndarray, row_indices: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Average the selected rows of ``table`` by group, returning zeros for empty groups."""
    sums = np.column_stack(
        [np.bincount(group_ids, column[row_indices], n_groups) for column in table.T]
    )
    return sums / np.maximum(np.bincount(group_ids, minlength=n_groups), 1)[:, None]
