"""Streaming state whose per-batch cost scales with the batch size rather than the stored history.

Arbitrarily late data must be processed. A watermark would drop it, and without one Spark's state store would keep
all history on the executors, so the state is persisted in tables instead.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.time import DAY, time_bucket
from hazeline.operators.joins import filter_by_keys
from hazeline.sources.table import NULL_PARTITION, Batch, Table

# Tiered compaction factor: compact after this many writes, compact again after this many compactions, and so on.
MERGE_EVERY = 16

_SPAN_FACTOR = 4


class MergeOnReadTable:
    """An append-only table whose rows are reduced to one per key by ``fold`` at read time.

    ``fold`` must be associative and must not move a key to another partition. It also runs during compaction, so a
    row is rewritten only a logarithmic number of times and reads scan few rows per key.
    """

    def __init__(
        self, table: Table, fold: Callable[[DataFrame], DataFrame] = lambda df: df
    ):
        self.table, self._fold = table, fold

    def add(self, df: DataFrame, batch: Batch) -> None:
        """Append a batch. Existing rows are read only when a compaction is due."""
        self.table.append(df, batch)
        version = self.table.manifest().version + 1
        versions_to_compact = 1
        while version % (versions_to_compact * MERGE_EVERY) == 0:
            versions_to_compact *= MERGE_EVERY
        if versions_to_compact > 1:
            self.table.compact(
                fold=self._fold, after_version=version - versions_to_compact
            )

    def add_and_read(
        self, df: DataFrame, batch: Batch, partitions: set[str]
    ) -> tuple[set[str], DataFrame]:
        """Append a batch and return the affected subset of ``partitions`` with the batch's rows in that subset.

        Both come from the newly written folders. ``df`` is recomputed only for a replayed batch or after a compaction.
        """
        old_manifest = self.table.manifest()
        self.add(df, batch)
        new_manifest = self.table.manifest()
        if (
            old_manifest.holds(batch)
            or new_manifest.version != old_manifest.version + 1
        ):
            affected_partitions = self.table.partitions_of(df) & partitions
            return affected_partitions, df.filter(
                self.table.label().isin(affected_partitions)
            )
        new_folders = [
            folder
            for folder in new_manifest.folders_of(partitions)
            if folder not in old_manifest.folders
        ]
        return {
            new_manifest.folders[folder] for folder in new_folders
        }, self.table.read_folders(new_manifest, new_folders)

    def read(self) -> DataFrame:
        """Return one merged row per key."""
        return self._fold(self.table.read())

    def beside(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that ``keys_df`` maps to, without applying ``fold``."""
        return self.table.read(self.table.partitions_of(keys_df))

    def matching(self, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the merged rows that match ``keys_df``. The join keys ``on`` must determine the partition."""
        return self._fold(filter_by_keys(self.beside(keys_df), keys_df, on))


class IntervalTable:
    """Per-city time intervals, bounded by the ``start`` and ``end`` columns and partitioned for lookup by day.

    An interval of up to 1, 4, 16, ... days is partitioned by the period of that length in which it starts. Those
    with a null end go to the null partition. A lookup for one day therefore reads two partitions per length.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, start: str, end: str
    ):
        self.table = Table(spark, path, _period_label(start, end), schema)
        self._key = F.struct("city_id", start).alias("_key")

    def around(self, days: Collection[int]) -> DataFrame:
        """Return a superset of the intervals that overlap any of ``days``, given as days since the epoch."""

        def may_overlap(label: str) -> bool:
            span, first_day = map(int, label.split("-days-from-"))
            return any(first_day <= day < first_day + 2 * span for day in days)

        return self.table.read(
            {
                part
                for part in self.table.partitions()
                if part == NULL_PARTITION or may_overlap(part)
            }
        )

    def exchange(self, old_df: DataFrame, new_df: DataFrame, batch: Batch) -> None:
        """Replace the intervals in ``old_df`` with ``new_df``, rewriting only the partitions of ``old_df``."""

        def replace_intervals(existing_df: DataFrame) -> DataFrame:
            retained_df = existing_df.select("*", self._key).join(
                old_df.select(self._key), "_key", "left_anti"
            )
            return retained_df.drop("_key").unionByName(new_df)

        self.table.update(replace_intervals, self.table.partitions_of(old_df), batch)


def _period_label(start: str, end: str) -> Column:
    first_day = time_bucket(start, DAY)
    days = time_bucket(end, DAY) - first_day
    span = F.pow(_SPAN_FACTOR, F.ceil(F.log(float(_SPAN_FACTOR), days + 0.5))).cast(
        "bigint"
    )
    return F.concat(span, F.lit("-days-from-"), first_day - F.pmod(first_day, span))
