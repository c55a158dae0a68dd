"""Score documents for toxicity by matching their clauses against a weighted grammar.

Training on labelled examples learns additional insult words and stems, in any language, and the
coefficients that map matches to a toxicity score. Scoring is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    exp,
    lit,
    octet_length,
    transform,
    xxhash64,
)

from stayframe.llm.grammar import (
    ENGLISH_LEXICON,
    PUNCTUATION_MARKS,
    Grammar,
    Role,
    compose,
)
from stayframe.llm.words import (
    TokenizedTexts,
    apply_text_udf,
    split_batches_by_bytes,
    sanitize_text,
)
from stayframe.workspace import materialize_as_table

_STEM_LENGTHS = (4, 5, 6, 7)
# A candidate insult needs this lift (toxic vs. clean frequency) and must occur in this many toxic examples.
_MIN_LIFT, _MIN_TOXIC_EXAMPLES = 15, 3
# Minimum marginal gain in abuse density, over the terms already selected, for a candidate to be selected.
_MIN_GAIN = 0.75
# Strength of the L2 regularization towards the default coefficients.
_PRIOR_PRECISION = 0.25

_EVIDENCE_TYPE = pa.struct(
    dict.fromkeys(["density", "strongest"], pa.float64())
    | dict.fromkeys(["n_clauses", "start", "end"], pa.int32())
)


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar-based toxicity classifier. The untrained model covers a few English insults and threats.

    `learned` maps the hash of each additional insult word or stem to its weight. `coefficients` are the
    log-odds intercept and the weights for a text's abuse density and its highest clause score.
    """

    vocabulary: Mapping[Role, str] = field(default_factory=ENGLISH_LEXICON.copy)
    grammar: Grammar = field(default_factory=compose)
    learned: Mapping[int, float] = field(default_factory=dict)
    coefficients: tuple[float, float, float] = (-4.0, 6.0, 1.5)

    def judge(self, text: Column | str) -> Column:
        """Return a struct with the text's `score` from 0 to 1, its matching clause count `n_clauses`, and the evidence.

        `start` and `end` are the character offsets of the highest-scoring clause, or null if none matches.
        A null or empty text gets the same score as any other text without a match.
        """
        evidence = apply_text_udf(self._evidence, _EVIDENCE_TYPE, text)
        bias, density_coef, strongest_coef = self.coefficients

        def with_score(features: Column) -> Column:
            log_odds = (
                bias
                + density_coef * features["density"]
                + strongest_coef * features["strongest"]
            )
            return features.withField("score", 1 / (1 + exp(-log_odds)))

        return transform(array(evidence), with_score)[0]

    def _evidence(self, texts: list[str]) -> list[dict]:
        words = TokenizedTexts(texts, PUNCTUATION_MARKS)
        roles, weights = self._tag(words)
        # Only sentences with an insult or a violent verb can match, so skip the rest.
        stops = np.concatenate([[-1], np.flatnonzero(roles == Role.STOP)])
        candidate_sentences = np.unique(
            np.searchsorted(
                stops, np.flatnonzero(np.isin(roles, (Role.INSULT, Role.VIOLENCE)))
            )
        )
        clauses_by_text = [[] for _ in texts]
        for first, stop in zip(
            stops[candidate_sentences - 1] + 1, stops[candidate_sentences]
        ):
            if score := self.grammar.score(
                roles[first:stop].tolist(), weights[first:stop].tolist()
            ):
                clauses_by_text[words.text_of[first]].append(
                    (score, words.start(first), words.end(stop - 1))
                )

        evidence = []
        for clauses, n_words in zip(clauses_by_text, np.diff(words.bounds)):
            max_score, start, end = max(clauses, default=(0.0, None, None))
            density = _compute_abuse_density(
                sum(score for score, _, _ in clauses), n_words
            )
            evidence.append(
                dict(
                    density=density,
                    strongest=max_score,
                    n_clauses=len(clauses),
                    start=start,
                    end=end,
                )
            )
        return evidence

    def _tag(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the role and weight of each word. Vocabulary entries take precedence over learned terms."""
        weights = np.zeros(len(words.hashes))
        positions, term_indices = _find_terms(words, list(self.learned))
        np.maximum.at(
            weights, positions, np.array(list(self.learned.values()))[term_indices]
        )
        roles = np.where(weights > 0, Role.INSULT, Role.OTHER)

        role_by_hash = {
            word_hash: role
            for role, text in self.vocabulary.items()
            for word_hash in TokenizedTexts([text], PUNCTUATION_MARKS).hashes
        }
        role_by_hash[TokenizedTexts([""], PUNCTUATION_MARKS).hashes[0]] = Role.STOP
        vocab_indices = pd.Index(np.array(list(role_by_hash))).get_indexer(words.hashes)
        in_vocab = np.flatnonzero(vocab_indices >= 0)
        roles[in_vocab], weights[in_vocab] = (
            np.array(list(role_by_hash.values()))[vocab_indices[in_vocab]],
            1.0,
        )
        return roles, weights


def _compute_abuse_density(match_scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return the length-normalized abuse density, from 0 to 1. A match counts for more in a shorter text."""
    return 1 - np.exp(-match_scores / (0.7 + n_words / 150))


def _extract_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signed hashes of all words and their stems."""
    term_groups = [
        (np.arange(len(words.hashes)), words.hashes),
        *map(words.stems, _STEM_LENGTHS),
    ]
    positions, hashes = map(np.concatenate, zip(*term_groups))
    return positions, hashes.view(np.int64)


def _find_terms(
    words: TokenizedTexts, target_terms: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each occurrence of a target term, and that term's index in `target_terms`."""
    positions, terms = _extract_terms(words)
    term_indices = pd.Index(target_terms, dtype=np.int64).get_indexer(terms)
    return positions[term_indices >= 0], term_indices[term_indices >= 0]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    base: ToxicityModel | None = None,
    max_examples: int = 20_000,
    max_candidates: int = 10_000,
) -> ToxicityModel:
    """Learn insults and coefficients from `labels` (`doc_id`, `toxic` 0 or 1) and the texts of those documents.

    Training uses at most `max_examples` labelled documents, sampled by a hash of their ids, and evaluates
    the top `max_candidates` terms. Label rows containing a null are ignored. Identical texts are deduplicated
    into one example, which is toxic if any of its labels is. Returns the `base` model if there are no examples.
    """
    model = base or ToxicityModel()
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    sample = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(max_examples)
    labelled = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = materialize_as_table(
        labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    )

    candidates = _candidates(examples, max_candidates)
    if candidates:
        schema = "example bigint, toxic int, n_words int, position int, term int"
        examples_with_id = examples.withColumn("example", xxhash64("text"))
        occurrences = (
            examples_with_id.mapInArrow(
                partial(_find_term_occurrences, list(candidates)), schema
            )
            .toArrow()
            .to_pandas()
        )
        term_weights = list(candidates.items())
        model = replace(
            model,
            learned={
                **model.learned,
                **dict(term_weights[term] for term in _select_terms(occurrences)),
            },
        )

    scored = examples.select("toxic", model.judge("text").alias("found"))
    training_data = np.array(
        sorted(
            scored.select(
                "toxic", lit(1.0), "found.density", "found.strongest"
            ).collect()
        )
    )
    if len(training_data) == 0:
        return model
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            training_data[:, 1:], training_data[:, 0], np.array(model.coefficients)
        ),
    )


def _candidates(examples: DataFrame, limit: int) -> dict[int, float]:
    """Return the terms with high lift in toxic examples, each mapped to the smoothed toxic share of its occurrences."""
    bytes_by_label = dict(
        examples.groupBy("toxic").agg(F.sum(octet_length("text"))).collect()
    )
    if not (bytes_by_label.get(0) and bytes_by_label.get(1)):
        return {}
    is_toxic = col("toxic")
    counts = examples.mapInArrow(
        _count_terms, "term bigint, toxic int, uses bigint, examples bigint"
    )
    totals = counts.groupBy("term").agg(
        F.sum(is_toxic * col("uses")).alias("in_toxic"),
        F.sum((1 - is_toxic) * col("uses")).alias("in_clean"),
        F.sum(is_toxic * col("examples")).alias("examples"),
    )
    lift = (
        col("in_toxic")
        / (col("in_clean") + 0.5)
        * (bytes_by_label[0] / bytes_by_label[1])
    )
    eligible_terms = totals.where(
        (lift >= _MIN_LIFT) & (col("examples") >= _MIN_TOXIC_EXAMPLES)
    )
    top_terms = eligible_terms.orderBy(desc("examples"), "term").limit(limit).collect()
    return {
        row.term: row.in_toxic / (row.in_toxic + row.in_clean + 0.5)
        for row in top_terms
    }


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches_by_bytes(batches):
        words = TokenizedTexts(chunk["text"].to_pylist())
        positions, terms = _extract_terms(words)
        row_indices = words.text_of[positions]
        occurrences = pa.table(
            {
                "term": terms,
                "toxic": chunk["toxic"].take(row_indices),
                "example": row_indices,
            }
        )
        aggregations = [("example", "count"), ("example", "count_distinct")]
        counts = occurrences.group_by(["term", "toxic"], use_threads=False).aggregate(
            aggregations
        )
        yield from counts.rename_columns(
            ["term", "toxic", "uses", "examples"]
        ).to_batches()


def _find_term_occurrences(
    candidates: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches_by_bytes(batches):
        words = TokenizedTexts(chunk["text"].to_pylist(), PUNCTUATION_MARKS)
        positions, term_indices = _find_terms(words, candidates)
        row_indices = words.text_of[positions]
        occurrence_columns = {
            "n_words": np.diff(words.bounds)[row_indices],
            "position": positions - words.bounds[row_indices],
            "term": term_indices,
        }
        example_columns = {
            name: chunk[name].take(row_indices) for name in ("example", "toxic")
        }
        yield pa.record_batch(
            example_columns
            | {
                name: values.astype(np.int32)
                for name, values in occurrence_columns.items()
            }
        )


def _select_terms(occurrences: pd.DataFrame) -> list[int]:
    """Select terms greedily by marginal gain: the density added to toxic examples minus that added to clean ones.

    A harmless word that only co-occurs with insults, as in near-duplicates of one toxic text, has little gain.
    """
    example_ids = occurrences.groupby("example").ngroup().to_numpy()
    word_ids = occurrences.groupby(["example", "position"]).ngroup().to_numpy()
    examples = occurrences.groupby("example")[["toxic", "n_words"]].first()
    sign = 2 * examples["toxic"].to_numpy() - 1
    n_words = examples["n_words"].to_numpy()
    rows_by_term = occurrences.groupby("term").indices
    match_counts = np.zeros(len(examples))
    is_covered = np.zeros(len(occurrences), bool)

    def count_new_matches(term: int) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            example_ids[rows_by_term[term]][~is_covered[word_ids[rows_by_term[term]]]],
            return_counts=True,
        )

    def compute_gain(term: int) -> float:
        ids, new_counts = count_new_matches(term)
        return sign[ids] @ (
            _compute_abuse_density(match_counts[ids] + new_counts, n_words[ids])
            - _compute_abuse_density(match_counts[ids], n_words[ids])
        )

    selected = []
    heap = sorted((-compute_gain(term), term) for term in rows_by_term)
    while heap and -heap[0][0] >= _MIN_GAIN:
        neg_cached_gain, term = heapq.heappop(heap)
        if (current_gain := compute_gain(term)) < -neg_cached_gain:
            heapq.heappush(heap, (-current_gain, term))
            continue
        np.add.at(match_counts, *count_new_matches(term))
        is_covered[word_ids[rows_by_term[term]]] = True
        selected.append(term)
    return selected


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps.

    Regularizing towards `prior` keeps the fit stable when labels are few or all of one class.
    """
    coefficients = prior
    for _ in range(50):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probabilities - labels) + _PRIOR_PRECISION * (
            coefficients - prior
        )
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + _PRIOR_PRECISION * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, np.linalg.norm(step))
    return tuple(coefficients.tolist())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `text` scores below the threshold, unchanged.

    Each row is scored on its text alone, so duplicate rows and other columns, null or not, have no
    effect. Empty input produces an empty result.
    """
    return docs.where(model.judge("text")["score"] < threshold)
