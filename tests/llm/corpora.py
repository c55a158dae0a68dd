"""Small synthetic corpora for tests."""

import random
import re
from string import ascii_lowercase

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "digest",
    "document",
    "node",
    "score",
    "size",
    "shard",
    "spans",
    "words",
    "found",
    "a.b",
]
SCHEMA = "doc_id bigint, text string, source string, " + ", ".join(
    f"`{name}` string" for name in CONFLICTING_COLUMNS
)


def random_words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9))) for _ in range(count)
    ]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_corpus(spark, rows):
    """Build a DataFrame from (doc_id, text[, source]) rows, with extra columns to test for name collisions."""
    padded_rows = [
        (*(*row, "web")[:3], *CONFLICTING_COLUMNS[:-1], None) for row in rows
    ]
    return spark.createDataFrame(padded_rows, SCHEMA).coalesce(2)


def edge_case_rows(n_long_words=30_000):
    """Return rows with nulls in every column, blank texts, a very long text, a duplicate row and a duplicate id."""
    return [
        (9001, None, "web"),
        (9002, "", None),
        (9003, " \t\n", "web"),
        (None, random_text("no id", 30), None),
        (9004, random_text("long", n_long_words), "books"),
        (9005, random_text("twice", 70), "web"),
        (9005, random_text("twice", 70), "web"),
        (9006, random_text("one id", 20), "web"),
        (9006, random_text("two texts", 20), "web"),
        (9007, "Ünï ÇÖDÉ 東京 🙂 İß", "web"),
    ]
