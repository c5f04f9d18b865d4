"""Storage interfaces for the star schema and their Parquet implementations."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.time import utc_day
from hazeline.schema import QUARANTINE, STAR_SCHEMA_TABLES, TableSpec
from hazeline.sources.table import PART, Batch, Table, in_schema
from hazeline.sources.topic import BATCH_BYTES, FolderLog


class Store(Protocol):
    """Read interface for the star schema tables."""

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table described by ``spec``."""


class Warehouse(Store, Protocol):
    """A store that jobs can write to."""

    def create(self) -> None:
        """Create any tables that do not exist."""

    def append(
        self, spec: TableSpec, df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Append rows to a table. Appending the same batch again is a no-op."""


class ParquetWarehouse:
    """Stores each warehouse table as a :class:`Table` under ``path``, with facts partitioned by UTC day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._tables: dict[str, Table] = {}

    def table(self, spec: TableSpec) -> Table:
        """Return the underlying star schema table, for operations other than append."""
        return self.side_table(
            spec.name, utc_day(spec.time_column) if spec.time_column else None, spec.ddl
        )

    def side_table(
        self, name: str, partition: Column | None = None, schema: str | None = None
    ) -> Table:
        """Return an auxiliary table, such as an archive or a table of rejected rows."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, f"{self.path}/{name}", partition, schema
            )
        return self._tables[name]

    def create(self) -> None:
        for spec in (*STAR_SCHEMA_TABLES, QUARANTINE):
            self.table(spec).create()

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def by_day(self, spec: TableSpec) -> DataFrame:
        """Read a fact table with its partition column exposed as ``utc_day`` to allow partition pruning."""
        return (
            self.table(spec)
            .scan()
            .withColumn("utc_day", F.col(PART).try_cast("date"))
            .drop(PART)
        )

    def append(
        self, spec: TableSpec, df: DataFrame, batch: Batch | None = None
    ) -> None:
        self.table(spec).append(df, batch)


def get_next_key(store: Store, spec: TableSpec) -> int:
    """Return the smallest positive key greater than every existing key in a fact table.

    For Parquet, the latest partition is read first so that file statistics can skip older files with no higher key.
    """
    if isinstance(store, ParquetWarehouse):
        days = sorted(store.table(spec).partitions())
        dfs = [
            store.table(spec).read(set(day_group))
            for day_group in (days[-1:], days[:-1])
            if day_group
        ]
    else:
        dfs = [store.read(spec)]
    next_key = 1
    for df in dfs:
        next_key = (
            df.filter(F.col(spec.key) >= next_key).agg(F.max(spec.key) + 1).first()[0]
            or next_key
        )
    return next_key


@dataclass(frozen=True)
class FactLogs:
    """A mirror that appends facts and alerts to separate logs for downstream streaming jobs."""

    spark: SparkSession
    path: str
    batch_bytes: int = BATCH_BYTES

    def log(self, spec: TableSpec) -> FolderLog:
        return FolderLog(
            self.spark, f"{self.path}/{spec.name}", spec.ddl, self.batch_bytes
        )

    def create(self) -> None:
        """Do nothing, since each log is created when its first segment is written."""

    def read(self, spec: TableSpec) -> DataFrame:
        return self.log(spec).read()

    def append(
        self, spec: TableSpec, df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Append rows, deduplicating against the latest segment, the only one that can contain a replayed batch."""
        log = self.log(spec)
        new_df = in_schema(df, spec.ddl).join(
            log.read(start=log.end() - 1), spec.key, "left_anti"
        )
        if not new_df.isEmpty():
            log.append(new_df)
