"""Shared storage for checkpoints and intermediate data that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stayframe.storage.folders import OwnedFolders, qualify_path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stayframe-")
    if not (sc.getCheckpointDir() or "").startswith(
        qualify_path(spark, checkpoint_dir)
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, for output with no caller-specified location."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path under the checkpoint directory and delete it recursively on exit."""
    owned_folders = OwnedFolders(spark)
    try:
        yield owned_folders.new(scratch_folder(spark, purpose))
    finally:
        owned_folders.remove_all()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet and read it back, so that the optimizer has accurate size statistics.

    A checkpoint, as used by `materialize`, inherits its plan's size estimate. In iterative joins the
    estimate's digit count grows exponentially, until planning takes minutes. After a step that
    multiplies rows the estimate is too low and can trigger an unsafe broadcast join.
    """
    path = path or scratch_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
