"""Define document keys, and join decisions computed on narrow rows back to the full documents.

A document's composite key is its `doc_id` and a `digest` of its text. Rows that share both are
duplicates of one document, different texts with the same id are distinct documents, and null is a
valid id that sorts last. Operators read only the columns they need and pass the rest through in a
struct, so input column names cannot collide with internal ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, xxhash64

DOC_KEY_COLUMNS = ("doc_id", "digest")

# Token definition for word counts and fingerprints: any run of characters other than ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_key_columns() -> list[Column]:
    """Return the `doc_id` and `digest` key columns, derived from `doc_id` and `text`."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("digest"),
    ]


def corpus_sort_key(*tiebreakers: str) -> Column:
    """Return a struct that sorts by document key, null ids last, and then by the `tiebreakers` columns."""
    return struct(
        col("doc_id").isNull().alias("has_no_id"), *DOC_KEY_COLUMNS, *tiebreakers
    )


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "inner", *, once: bool = False
) -> DataFrame:
    """Join `docs` to `decisions` on the document key, with each input row wrapped in a `row` struct.

    With `once`, rows are deterministically deduplicated to one per document before the join.
    """
    rows = docs.select(
        struct(*doc_key_columns()).alias("document"), struct("*").alias("row")
    )
    if once:
        dedup_window = Window.partitionBy("document").orderBy(
            col("row").dropFields("text").cast("string")
        )
        rows = (
            rows.withColumn("repeat", row_number().over(dedup_window))
            .where("repeat = 1")
            .drop("repeat")
        )
    keyed_decisions = decisions.withColumn("document", struct(*DOC_KEY_COLUMNS)).drop(
        *DOC_KEY_COLUMNS
    )
    return rows.join(keyed_decisions, "document", how)
