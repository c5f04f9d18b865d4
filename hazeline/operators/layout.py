"""Partitioning and query plan tuning helpers that do not affect results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import alias_columns

_MIN_SPLIT_BYTES = 4 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition ahead of expensive per-row work, but only if the input is too small for its scan to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, key)
        if estimate_size_bytes(df) < cores * _MIN_SPLIT_BYTES
        else df
    )


def repartition_per_core(df: DataFrame, *keys: str) -> DataFrame:
    """Create one partition per core, for small but compute-heavy data that Spark would otherwise coalesce by size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns through a generator, so predicate pushdown does not duplicate their expressions."""
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(columns)))))
