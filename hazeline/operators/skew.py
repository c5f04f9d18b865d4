"""Detect and split skewed keys that are too large for one task.

``spark.hazeline.maxGroupRows`` limits how many rows of one key a task processes in order, and
``spark.hazeline.taskRows`` sets roughly how many rows a task sorts or caches in total. Both affect only
partitioning, never results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.time import DAY, MICROS_PER_SECOND
from hazeline.operators.joins import lookup_join
from hazeline.sources.workspace import materialize

GROUP_ROWS_SETTING = "spark.hazeline.maxGroupRows"
DEFAULT_GROUP_ROWS = 50_000
TASK_ROWS_SETTING = "spark.hazeline.taskRows"
DEFAULT_TASK_ROWS = 400_000

BLOCK = ["city_id", "block"]

# Split an oversized block into at least this many slices, so a few iterations can isolate even a single timestamp.
_MIN_SLICES = 32


def max_group_rows(df: DataFrame) -> int:
    """Return the maximum number of rows per key that one task should process."""
    return int(df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def estimate_task_count(df: DataFrame) -> int:
    """Return a partition count for ``df`` that bounds the rows per task and uses all cores.

    Spark partitions by compressed size or by a fixed partition count, neither of which bounds a task's memory.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(-(-df.count() // rows_per_task), spark.sparkContext.defaultParallelism)


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str], spread_by: str, *periods: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed and skewed keys (None if there are none), counting per ``periods`` if given."""
    oversized = (
        df.groupBy(*keys, *periods).count().filter(F.col("count") > max_group_rows(df))
    )
    hot_keys = materialize(oversized.select(*keys).distinct())
    if hot_keys.isEmpty():
        return df, None
    return lookup_join(df, hot_keys, keys, spread_by, "left_anti"), lookup_join(
        df, hot_keys, keys, spread_by, "left_semi"
    )


class TimeBlocks:
    """Partitions each city's timeline so that a block's ``events`` fit in one task or all share one timestamp.

    Blocks start as UTC days. Oversized blocks are repeatedly split between their first and last event until none
    can be split further. The splits are stored in materialized tables, which have rows only for high-volume cities.
    """

    def __init__(self, events: DataFrame):
        self._cuts: list[DataFrame] = []
        max_rows = max_group_rows(events)
        micros = F.unix_micros("ts")
        num_slices = F.greatest(2 * F.count("*") / max_rows, F.lit(_MIN_SLICES))
        width = F.ceil((F.max(micros) - F.min(micros)) / num_slices)
        while True:
            blocks = self.add_to(events.filter("city_id is not null")).groupBy(*BLOCK)
            block_stats = blocks.agg(
                F.count("*").alias("count"),
                F.min(micros).alias("_first"),
                width.alias("_width"),
            )
            oversized = materialize(
                block_stats.filter(F.col("count") > max_rows).drop("count")
            )
            max_width = oversized.agg(F.max("_width")).first()[0]
            if not max_width:
                break
            self._cuts.append(oversized.filter("_width > 0"))
        self.floods = None if max_width is None else oversized.select(*BLOCK)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add ``block``, the block's start in epoch microseconds. ``df`` must be a subset of the original events."""
        micros = F.unix_micros("ts")
        df = df.withColumn("block", micros - F.pmod(micros, DAY * MICROS_PER_SECOND))
        slice_start = F.coalesce(
            micros - (micros - F.col("_first")) % F.col("_width"), "block"
        )
        for splits in self._cuts:
            df = (
                lookup_join(df, splits, BLOCK, "ts", "left")
                .withColumn("block", slice_start)
                .drop("_first", "_width")
            )
        return df


def deduplicate_readings_by_block(
    readings: DataFrame, *measures: str, **periods: Column
) -> DataFrame:
    """Deduplicate readings by city and timestamp, partitioning by city, ``block`` and any ``periods``.

    The highest ``record_id`` is kept. This reuses the sort that per-block processing already needs, so there is
    only one shuffle. Only timestamps with too many duplicates for one task are deduplicated before it.
    """
    df = readings.filter("city_id is not null").select(
        "city_id", "ts", "record_id", *measures
    )
    blocks = TimeBlocks(df)
    df = blocks.add_to(df).withColumns(periods)
    if blocks.floods is not None:
        skewed_rows = lookup_join(df, blocks.floods, BLOCK, "record_id", "left_semi")
        latest_ids = materialize(
            skewed_rows.groupBy(*BLOCK).agg(F.max("record_id").alias("_newest"))
        )
        joined = lookup_join(df, latest_ids, BLOCK, "record_id", "left")
        df = joined.filter("_newest is null or _newest = record_id").drop("_newest")
    df = df.repartition(estimate_task_count(readings), *BLOCK, *periods)
    next_ts = F.lead("ts").over(
        Window.partitionBy(*BLOCK, *periods).orderBy("ts", "record_id")
    )
    return (
        df.withColumn("_next", next_ts)
        .filter("not _next <=> ts")
        .drop("_next", "record_id")
    )
