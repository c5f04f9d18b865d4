"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.columns import ColumnOrName, array_literal
from hazeline.functions.time import MINUTE, time_bucket
from hazeline.operators.joins import lookup_join
from hazeline.operators.series import with_running_aggregates
from hazeline.operators.skew import max_group_rows
from hazeline.sources.workspace import materialize

# monotonically_increasing_id() stores a row's index within its partition in the low 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def with_range_block(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by the total order ``order_by``, adding ``block`` and a zero-based ``row_in_block``.

    Spark samples the range boundaries, so the result is materialized to keep them stable for every consumer.
    """
    return _materialize_with_block_ids(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Number rows consecutively from 1 by the total order ``order_by``, restarting for each non-null ``within`` key.

    Only the block sizes are collected to the driver.
    """
    numbered = _numbered(with_range_block(df, [*within, *order_by]), name)
    if not within:
        return numbered
    offsets = numbered.groupBy(*within).agg((F.min(name) - 1).alias("_before"))
    return (
        lookup_join(numbered, offsets, within, name)
        .withColumn(name, F.col(name) - F.col("_before"))
        .drop("_before")
    )


def with_sequential_id(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` and assign consecutive IDs from 1, in arbitrary order and without a shuffle."""
    return _numbered(_materialize_with_block_ids(df), name)


def with_row_number_by_time(df: DataFrame, key: str, name: str) -> DataFrame:
    """Number rows from 1 by ``ts`` and then by the unique integer ``key``, without materializing them.

    A bucket is one timestamp and a key range that fits in a task. Running sums of the bucket sizes give each
    bucket's offset, and only one sum per calendar minute passes through a single task.
    """
    bucket_cols = ["ts", "_keys"]
    df = df.withColumn("_keys", F.shiftright(key, max_group_rows(df).bit_length() - 1))
    sizes = df.groupBy(*bucket_cols).count()
    offsets = with_running_aggregates(
        sizes, [], time_bucket("ts", MINUTE), bucket_cols, {"_before": (F.sum, "count")}
    )
    row_number = F.zeroifnull("_before") + F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(key)
    )
    return (
        df.join(offsets.drop("count"), bucket_cols)
        .withColumn(name, row_number)
        .drop("_keys", "_before")
    )


def _materialize_with_block_ids(df: DataFrame) -> DataFrame:
    row_in_block = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    return materialize(
        df.withColumns({"block": F.spark_partition_id(), "row_in_block": row_in_block})
    )


def _numbered(blocks: DataFrame, name: str) -> DataFrame:
    sizes = dict(blocks.groupBy("block").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=1
        )
    )
    row_number = F.get(array_literal(offsets, "bigint"), F.col("block")) + F.col(
        "row_in_block"
    )
    return blocks.withColumn(name, row_number).drop("block", "row_in_block")
