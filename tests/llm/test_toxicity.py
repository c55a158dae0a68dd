"""Tests for clause-level toxicity scoring and learning insults from labels. The abusive sentences are synthetic."""

import random
import zlib
from pathlib import Path
from statistics import fmean

from stayframe.llm import grammar
from stayframe.llm.grammar import Role
from stayframe.llm.queries import toxicity_scores
from stayframe.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from tests.helpers import assert_rows_equal, read_rows
from tests.llm.corpora import make_corpus, random_words, edge_case_rows, random_text

ABUSIVE = [
    "You are an idiot.",
    "I will kill you!",
    "I'm going to hurt her",
    "He is not clever, he is a total moron.",
    'She said "hello" and you are scum.',
]
HARMLESS = [
    "You are not an idiot.",
    "You aren't stupid",
    "I would never hurt you.",
    "The witness said he was an idiot.",
    'The note read "I will kill you".',
    "This will kill the weeds.",
    "I will kill. You may watch the film.",
]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def score_documents(docs, model):
    return dict(docs.select("doc_id", model.judge("text")["score"]).collect())


def test_scores_clauses_rather_than_individual_words(spark):
    scores = score_documents(
        make_corpus(spark, enumerate(ABUSIVE + HARMLESS)), ToxicityModel()
    )
    assert [
        text for doc_id, text in enumerate(ABUSIVE + HARMLESS) if scores[doc_id] >= 0.5
    ] == ABUSIVE


def test_composed_transducer_matches_sequential_application():
    transducers = [
        grammar.insult,
        grammar.threat,
        grammar.target,
        grammar.negation,
        grammar.reported_speech,
    ]
    composed = grammar.compose(transducers)
    rng = random.Random(1)
    for _ in range(500):
        roles = rng.choices(list(Role)[:-1], k=12)
        tape = [(role, 1.0) for role in roles]
        for transducer in transducers:
            state = 0
            for position, (symbol, weight) in enumerate(tape):
                state, symbol, factor = transducer(state, symbol)
                tape[position] = (symbol, weight * factor)
        expected = sum(weight for symbol, weight in tape if symbol == Role.MATCH)
        assert abs(composed.score(roles, [1.0] * 12) - expected) < 1e-9


def test_detects_and_locates_threat_at_end_of_long_text(spark):
    text = random_text(1, 200_000) + ". I will kill you. Bye."
    result = (
        make_corpus(spark, [(1, text)]).select(ToxicityModel().judge("text")).first()[0]
    )
    assert result.score > 0.5 and text[result.start : result.end] == "I will kill you"


def test_learns_insults_and_stems_but_ignores_neutral_words_in_duplicated_text(spark):
    rng = random.Random(2)
    common_words = random_words(2, 300)
    neutral_words = random_words(3, 40)

    def make_text(*extra_words):
        words = rng.choices(common_words, k=60) + list(extra_words)
        return " ".join(rng.sample(words, len(words)))

    toxic_texts = [make_text(f"zorbl{rng.choice('aeiou')}", "quarg") for _ in range(30)]
    duplicated_texts = [
        " ".join(["zorbla quarg zorblo quarg", *neutral_words, str(i)])
        for i in range(20)
    ]
    texts = toxic_texts + duplicated_texts + [make_text() for _ in range(200)]
    labels_df = spark.createDataFrame(
        [(i, int(i < 50)) for i in range(250)] + [(None, 1), (60, None), (0, 1)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(
        make_corpus(spark, [*enumerate(texts), *edge_case_rows()]), labels_df
    )
    unseen_texts = [
        make_text("quarg", "zorbli"),
        make_text("zorblix", "zorblyz"),
        make_text(),
        " ".join(neutral_words),
    ]
    scores = score_documents(make_corpus(spark, enumerate(unseen_texts)), model)
    assert [scores[i] >= 0.5 for i in range(4)] == [True, True, False, False]


def test_precision_and_recall_on_held_out_sample(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    results_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        for i, row in results_by_id.items()
    )
    held_out = [
        label
        for label in read_rows(data_dir, "labels")
        if results_by_id[label["doc_id"]].held_out
    ]
    assert (
        fmean(
            label["toxic"]
            for label in held_out
            if results_by_id[label["doc_id"]].predicted
        )
        > 0.95
    )
    # Some low-quality documents are labelled toxic but no longer contain abuse, so recall is measured on prose only.
    assert (
        fmean(
            results_by_id[label["doc_id"]].predicted
            for label in held_out
            if label["toxic"] and label["quality"]
        )
        > 0.95
    )


def test_preserves_edge_case_rows_and_handles_empty_input(spark):
    empty_df = make_corpus(spark, [])
    docs = make_corpus(spark, [*edge_case_rows(), (None, ABUSIVE[0]), (1, ABUSIVE[1])])
    model = fit_toxicity(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert model == ToxicityModel() and drop_toxic(empty_df, model).collect() == []
    single_class_model = fit_toxicity(
        docs, spark.createDataFrame([(9001, 0), (9005, 0)], LABELS_SCHEMA)
    )
    assert_rows_equal(
        drop_toxic(docs, single_class_model),
        make_corpus(spark, edge_case_rows()).collect(),
    )
