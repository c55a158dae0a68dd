"""Queries that run each corpus operator, with production settings, on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    crc32,
    format_string,
    lit,
    regexp_extract,
    sort_array,
)

from stayframe.llm.decontamination import find_leaks
from stayframe.llm.documents import DOC_KEY_COLUMNS
from stayframe.llm.licenses import scan_licenses
from stayframe.llm.mixing import plan_mix
from stayframe.llm.passages import find_duplicate_spans, remove_spans
from stayframe.llm.pseudo_likelihood import fit_language_model, score_documents
from stayframe.llm.simhash import find_near_duplicate_groups
from stayframe.llm.token_files import read_documents, write_token_files
from stayframe.llm.toxicity import ToxicityModel, fit_toxicity
from stayframe.llm.url_filter import (
    LISTED_RULES_SCHEMA,
    classify_urls,
    mine_rules,
    extract_path,
)
from stayframe.llm.vector_search import quantize, top_inner_products
from stayframe.operators.joins import join_on
from stayframe.session import create_local_df
from stayframe.sources.tables import read_table, ensure_parallelism
from stayframe.workspace import scratch_folder

SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
MIX_PARAMS = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
# Explicit allow and block rules by host and path.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item, its edit distance and its place."""
    return find_leaks(
        _load_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("digest")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _load_documents(spark, data_dir), **SIMHASH_PARAMS
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def is_held_out() -> Column:
    """Return whether a `doc_id` is in the 20% holdout set used to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and the span of its most toxic clause."""
    docs = _load_documents(spark, data_dir)
    scored = docs.select(
        "doc_id", toxicity_model(spark, data_dir).judge("text").alias("found")
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "found.score",
        (col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.n_clauses",
        col("found.start").alias("clause_start"),
        col("found.end").alias("clause_end"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding, ranked by inner product after quantization."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix, with its source's size and target."""
    mix = plan_mix(
        read_table(spark, data_dir, "documents"), whole_documents=False, **MIX_PARAMS
    )
    sampled_totals = mix.placements.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sum("words").alias("taken"), sort_array(collect_list("shard")).alias("shards")
    )
    documents = join_on(
        mix.documents, sampled_totals, DOC_KEY_COLUMNS, "left", match_nulls=True
    ).fillna({"taken": 0})
    with_targets = documents.join(broadcast(mix.sources), "source_no")
    return with_targets.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the explicit rules, falling back to rules mined from labelled pages.

    A page is labelled if its path ends in a labelled document's id, and unwanted if that document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(
        extract_path(col("url")), r"/([0-9]+)(/|\.html)?$", 1
    ).try_cast("bigint")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS unwanted"
    )
    mined_rules = mine_rules(
        pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
    )
    classified = classify_urls(
        pages, create_local_df(spark, URL_RULES, LISTED_RULES_SCHEMA), mined_rules
    )
    return classified.select("page.page_id", *classified.drop("page").columns)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with long duplicate passages removed, along with the removed spans."""
    docs = _load_documents(spark, data_dir).select("doc_id", "text")
    deduplicated = remove_spans(docs, find_duplicate_spans(docs))
    removed_chars = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated.select(
        "row.*",
        removed_chars.alias("removed_chars"),
        col("spans").alias("removed_spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and perplexity under a model trained on the full corpus."""
    docs = _load_documents(spark, data_dir)
    scored = score_documents(docs, fit_language_model(docs))
    return scored.select("row.doc_id", "n_tokens", "log_likelihood", "perplexity")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the span and coverage of every match."""
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "row.doc_id", "licenses", "matches"
    )


def export_tokens(
    docs: DataFrame, *order: Column, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to the shared scratch directory, then read back each document's offset, length and checksum."""
    spark = docs.sparkSession
    output_dir = scratch_folder(spark, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(
        docs.select("doc_id", "text"),
        output_dir,
        tokenizer_file,
        end_id=EOS_TOKEN_ID,
        order=order,
    )
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export token files ordered by `doc_id` and return each document's start offset, length and checksum."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), col("doc_id").asc_nulls_last()
    )
