"""Score documents by pseudo-log-likelihood: how well each token is predicted from its left and right context.

A token's probability is the probability of its frequency class, predicted by a window network with the
token masked, times the token's relative frequency within that class across the corpus. Spark counts every
token and trains the network on every document using local SGD: in each step, tasks start from the same
weights and run gradient descent on their partition of that step's documents, then their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from string import punctuation
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, lit, log, pmod, xxhash64

from stayframe.llm.documents import DOC_KEY_COLUMNS, doc_key_columns, join_decisions
from stayframe.llm.window_network import WindowNetwork
from stayframe.llm.words import (
    TokenizedTexts,
    apply_text_udf,
    split_batches_by_bytes,
    sanitize_text,
)
from stayframe.operators.joins import salted_join
from stayframe.workspace import materialize_as_table

_PUNCTUATION_MARKS = punctuation + "\n"
_TOKENS_PER_UPDATE = 2_048
_TOKENS_PER_COUNT_BATCH = 1 << 22
# Cumulative corpus fractions at which weights are averaged. Early steps are short to keep hidden units aligned across tasks.
_STEP_SIZES = (0, 1 / 16, 1 / 4, 1)
_SCORE_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "log_likelihood": pa.float64(),
        "rare": pa.list_(pa.int64()),
    }
)


class LanguageModel(NamedTuple):
    """A trained network and its vocabulary of frequent `tokens`, in descending order of frequency.

    The per-token arrays end with an out-of-vocabulary entry that assumes a count of one. Out-of-vocabulary
    tokens with higher counts stay on the cluster in the `rare` DataFrame, with columns `token` and `n` (its count).
    """

    network: WindowNetwork
    weights: np.ndarray
    tokens: pd.Index
    token_class: np.ndarray
    log_share: np.ndarray
    rare: DataFrame | None = None

    def sequences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield consecutive mini-batches of embedding rows, classes and within-class log-probabilities.

        Texts are separated by padding, which uses embedding row 0. The next rows are shared per class,
        followed by dedicated rows for the most frequent tokens.
        """
        radius = self.network.radius
        first_token_row = 1 + self.network.n_classes
        token_ids = self.tokens.get_indexer(words.hashes.view(np.int64)) % (
            len(self.tokens) + 1
        )
        has_own_row = token_ids < self.network.n_rows - first_token_row
        positions = np.arange(len(token_ids)) + radius * (words.text_of + 1)
        length = positions[-1] + radius + 1
        rows = np.zeros(length, np.int64)
        classes = np.full(length, -1)
        log_share = np.zeros(length)
        classes[positions], log_share[positions] = (
            self.token_class[token_ids],
            self.log_share[token_ids],
        )
        rows[positions] = np.where(
            has_own_row, first_token_row + token_ids, 1 + classes[positions]
        )
        for start in range(radius, length - radius, _TOKENS_PER_UPDATE):
            stop = min(start + _TOKENS_PER_UPDATE, length - radius)
            yield rows[start - radius : stop + radius], classes[start:stop], log_share[
                start:stop
            ]

    def token_scores(self, words: TokenizedTexts) -> np.ndarray:
        """Return each token's log-probability given its context, assuming a count of one for rare tokens."""
        scores = []
        for rows, classes, log_share in self.sequences(words):
            non_padding = np.flatnonzero(classes >= 0)
            scores.append(
                self.network.log_probabilities(self.weights, rows)[
                    classes[non_padding], non_padding
                ]
                + log_share[non_padding]
            )
        return np.concatenate(scores)


def tokenize_texts(texts: list[str]) -> TokenizedTexts:
    """Tokenize texts into lowercase words, ASCII punctuation and newlines. Every text ends with a newline token."""
    return TokenizedTexts(texts, _PUNCTUATION_MARKS)


def fit_language_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    *,
    vocabulary_size: int = 1 << 19,
    epochs: int = 1,
    learning_rate: float = 0.1,
) -> LanguageModel:
    """Count tokens and train on the full `text` of every row, including duplicates. Null is treated as empty.

    Each token's probability is based on its own count. Only the counts of at most `vocabulary_size` frequent tokens
    and one set of weights are collected to the driver; the remaining counts are joined in at scoring time. Unseen
    tokens get a count of one. With empty input, the model assigns every token a probability of one.
    """
    texts = docs.select(sanitize_text("text").alias("text"))
    model, rare_counts = _build_unigram_model(texts, network, vocabulary_size)
    for epoch in range(epochs):
        hash_fraction = pmod(xxhash64(lit(epoch), "text"), lit(1 << 20)) / (1 << 20)
        for low, high in pairwise(_STEP_SIZES):
            train_partition = partial(_run_adagrad, model, learning_rate)
            task_deltas = texts.where(
                (hash_fraction >= low) & (hash_fraction < high)
            ).mapInArrow(train_partition, "index int, move float, n bigint")
            mean_deltas = task_deltas.groupBy("index").agg(
                F.sum(col("move") * col("n")) / F.sum("n")
            )
            index, delta = (
                column.to_numpy() for column in mean_deltas.toArrow().columns
            )
            updated_weights = model.weights + np.bincount(
                index, delta, len(model.weights)
            )
            model = model._replace(weights=updated_weights.astype(np.float32))
    return model._replace(rare=rare_counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row as a `row` struct with its `n_tokens`, total `log_likelihood` and `perplexity`.

    Lower perplexity indicates more typical text. A null or empty text has only the end-of-text token. Every row
    is scored on its own full `text`, regardless of duplicates or `doc_id`. Empty input returns an empty result.
    """
    score = apply_text_udf(
        partial(_score, model._replace(rare=None)), _SCORE_TYPE, "text"
    )
    scores = docs.select(*doc_key_columns(), score.alias("score")).select(
        *DOC_KEY_COLUMNS, "score.*"
    )
    scores = materialize_as_table(scores.dropDuplicates(list(DOC_KEY_COLUMNS)))
    rare_counts = salted_join(
        scores.select(*DOC_KEY_COLUMNS, explode("rare").alias("token")),
        model.rare,
        ["token"],
    )
    terms = scores.drop("rare").union(
        rare_counts.select(*DOC_KEY_COLUMNS, lit(0), log("n"))
    )
    # Sum as decimals so the result does not depend on row order.
    total = (
        F.sum(col("log_likelihood").cast("decimal(28,12)"))
        .cast("double")
        .alias("log_likelihood")
    )
    totals = materialize_as_table(
        terms.groupBy(*DOC_KEY_COLUMNS).agg(F.sum("n_tokens").alias("n_tokens"), total)
    )
    scored = join_decisions(docs, totals).drop("document")
    return scored.withColumn(
        "perplexity", exp(-col("log_likelihood") / col("n_tokens"))
    )


def _build_unigram_model(
    texts: DataFrame, network: WindowNetwork, vocabulary_size: int
) -> tuple[LanguageModel, DataFrame]:
    """Return the untrained model, which predicts unigram frequencies, and separately its `rare` token counts."""
    partial_counts = texts.mapInArrow(_count_tokens, "token bigint, n bigint")
    counts = materialize_as_table(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
    )
    # N tokens have fewer than sqrt(2N) distinct counts, so a histogram finds the vocabulary cutoff without sorting the tokens.
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    count_values, n_words = (column.to_numpy() for column in histogram.columns)
    max_rare_count = count_values[np.cumsum(n_words) > vocabulary_size].max(initial=0)
    vocabulary = (
        counts.where(col("n") > int(max_rare_count))
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )

    # All rare tokens share one class, which includes a pseudocount of one for unseen tokens.
    token_counts = vocabulary["n"].to_numpy()
    token_counts = np.append(
        token_counts, count_values @ n_words - token_counts.sum() + 1
    )
    token_class = _assign_frequency_classes(token_counts, network.n_classes)
    class_counts = np.bincount(token_class, token_counts, network.n_classes)
    log_share = np.log(np.append(token_counts[:-1], 1) / class_counts[token_class])
    weights = network.initial_weights(class_counts / class_counts.sum())
    model = LanguageModel(
        network,
        weights,
        pd.Index(vocabulary["token"].to_numpy()),
        token_class,
        log_share,
    )
    return model, counts.where(col("n").between(2, int(max_rare_count)))


def _assign_frequency_classes(token_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin tokens, sorted by descending frequency, into classes that each take an equal share of the remaining count."""
    cumulative_counts = np.cumsum(token_counts)
    classes = np.zeros(len(token_counts), np.int32)
    start = 0
    for class_id in range(n_classes):
        classes[start:] = class_id
        assigned_count = cumulative_counts[start - 1] if start else 0
        start = min(
            len(token_counts),
            1
            + np.searchsorted(
                cumulative_counts,
                assigned_count
                + (cumulative_counts[-1] - assigned_count) / (n_classes - class_id),
            ),
        )
    return classes


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_count_batch(hash_arrays: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(hash_arrays), return_counts=True)),
            ["token", "n"],
        )

    buffer = []
    for chunk in split_batches_by_bytes(batches):
        buffer.append(tokenize_texts(chunk["text"].to_pylist()).hashes.view(np.int64))
        if sum(map(len, buffer)) >= _TOKENS_PER_COUNT_BATCH:
            yield build_count_batch(buffer)
            buffer = []
    if buffer:
        yield build_count_batch(buffer)


def _run_adagrad(
    model: LanguageModel, learning_rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run Adagrad over a partition's texts and yield each weight's delta with the number of tokens trained on."""
    weights = model.weights.copy()
    squared_gradient_sum = np.ones_like(model.weights)
    n_tokens = 0
    for chunk in split_batches_by_bytes(batches):
        words = tokenize_texts(chunk["text"].to_pylist())
        n_tokens += len(words.hashes)
        for rows, classes, _ in model.sequences(words):
            gradient = model.network.gradient(weights, rows, classes)
            squared_gradient_sum += gradient * gradient
            weights -= learning_rate * gradient / np.sqrt(squared_gradient_sum)
    if n_tokens:
        index = np.arange(len(weights), dtype=np.int32)
        yield pa.record_batch(
            {
                "index": index,
                "move": weights - model.weights,
                "n": np.full(len(weights), n_tokens),
            }
        )


def _score(model: LanguageModel, texts: list[str]) -> pa.Array:
    words = tokenize_texts(texts)
    log_likelihoods = np.add.reduceat(model.token_scores(words), words.bounds[:-1])
    tokens = words.hashes.view(np.int64)
    rare_positions = np.flatnonzero(model.tokens.get_indexer(tokens) < 0)
    rare_tokens = pa.ListArray.from_arrays(
        np.searchsorted(rare_positions, words.bounds).astype(np.int32),
        tokens[rare_positions],
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), log_likelihoods, rare_tokens], fields=_SCORE_TYPE.fields
    )
