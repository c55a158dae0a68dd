"""Access the tables in a data directory."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayframe.storage.folders import exists, file_version, is_folder, is_versioned
from stayframe.storage.tables import StoredTable


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in `data_dir`."""
    location = _table_path(data_dir, name)
    return (
        StoredTable(spark, location).exists()
        if is_versioned(spark, location)
        else exists(spark, location)
    )


def stored_table(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    """Return a writable table in `data_dir`. Plain Parquet is rejected because a write would shadow its existing rows."""
    location = _table_path(data_dir, name)
    if exists(spark, location) and not is_versioned(spark, location):
        raise FileExistsError(
            f"{location} is plain Parquet, which can be read but not written to"
        )
    return StoredTable(spark, location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder, whether it is plain Parquet or was stored by this library."""
    location = _table_path(data_dir, name)
    if is_folder(spark, location):
        return (
            StoredTable(spark, location).read()
            if is_versioned(spark, location)
            else spark.read.parquet(location)
        )
    if not exists(spark, location):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}")
    return spark.read.schema(
        _infer_file_schema(spark, location, file_version(spark, location))
    ).parquet(location)


def count_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return the table's row count as `n_rows`, which is 0 if the table does not exist."""
    df = (
        read_table(spark, data_dir, name)
        if has_table(spark, data_dir, name)
        else spark.range(0)
    )
    return df.groupBy().count().toDF("n_rows")


@lru_cache(maxsize=128)
def _infer_file_schema(
    spark: SparkSession, location: str, _version: tuple[int, int]
) -> StructType:
    """Infer a file's schema. Cached per file version because inference runs a job that costs as much as a small query."""
    return spark.read.parquet(location).schema


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores, ahead of expensive per-row work.

    A DataFrame that already has enough partitions is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() * 2 > parallelism
        else df.repartition(parallelism)
    )
