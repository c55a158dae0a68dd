"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, mix sources, and write token files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayframe.llm.decontamination import drop_contaminated
from stayframe.llm.mixing import apply_mix_plan, plan_mix
from stayframe.llm.queries import (
    MIX_PARAMS,
    SIMHASH_PARAMS,
    export_tokens,
    toxicity_model,
)
from stayframe.llm.simhash import drop_near_duplicates
from stayframe.llm.toxicity import drop_toxic
from stayframe.sources.tables import read_table
from stayframe.workspace import materialize_as_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by the toxicity model. Null or empty texts, null ids and duplicates are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, **SIMHASH_PARAMS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The rows that contain no benchmark item. Null and empty texts, null ids and repeats all stay."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight, at most twice each, into shuffled shards. Drop texts with no words."""
    return apply_mix_plan(docs, plan_mix(docs, **MIX_PARAMS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids in mix order, and return each row's position in the output files and its checksum."""
    return export_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Texts are never truncated, extra columns are passed through up to the last stage, and
    empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
