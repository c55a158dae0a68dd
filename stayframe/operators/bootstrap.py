"""Bootstrap confidence intervals for the means of groups of any size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    percentile,
    pmod,
    posexplode,
    xxhash64,
)

from stayframe.operators.joins import salted_join

_ROWS_PER_BLOCK = 4_096


def bootstrap_mean(
    df: DataFrame,
    keys: list[str],
    id_col: str,
    value_col: str,
    *,
    resamples: int = 1_000,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each group's size `n`, its `mean`, and the percentile confidence interval from `low` to `high`.

    `id_col` identifies a row within its group. Large groups are hash-partitioned into blocks that are
    resampled independently; fixing the sample size per block narrows the interval by about one part
    in 8,000. Seeds are derived from the data, so the result is deterministic.
    """
    group_sizes = df.groupBy(*keys).agg(count("*").alias("n"))
    blocks_df = salted_join(df, group_sizes, keys, match_nulls=True).withColumn(
        "block", pmod(xxhash64(id_col), ceil(col("n") / _ROWS_PER_BLOCK))
    )

    def resample_block(block: pd.DataFrame) -> pd.DataFrame:
        values = block.sort_values(id_col)[value_col].to_numpy(float)
        rng = np.random.default_rng(abs(int(block["seed"].iloc[0])))
        sums = rng.choice(values, size=(resamples, len(values))).sum(axis=1)
        return block.iloc[:1][[*keys, "n"]].assign(total=values.sum(), sums=[sums])

    schema = (
        f"{group_sizes.schema.toNullable().toDDL()}, total double, sums array<double>"
    )
    seeded_df = blocks_df.withColumn("seed", xxhash64(*keys, "block"))
    means_df = (
        seeded_df.groupBy(*keys, "block")
        .applyInPandas(resample_block, schema)
        .select(*keys, "n", "total", posexplode("sums").alias("resample", "sum"))
        .groupBy(*keys, "n", "resample")
        .agg(
            (F.sum("total") / col("n")).alias("mean"),
            (F.sum("sum") / col("n")).alias("resampled"),
        )
    )
    tail_probability = (1 - confidence) / 2
    return means_df.groupBy(*keys, "n").agg(
        F.min("mean").alias("mean"),
        percentile("resampled", tail_probability).alias("low"),
        percentile("resampled", 1 - tail_probability).alias("high"),
    )
