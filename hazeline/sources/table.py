"""A versioned Parquet table with atomic, idempotent writes.

Spark writes each change to a new directory. A small versioned manifest then lists the directories that make up
the table, so a failed job leaves no partial output visible and nothing is overwritten in place.
Directories are named ``data=<version>-<id>/part=<label>``, which enables partition discovery and pruning.
"""

from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.sources.files import HadoopFileSystem
from hazeline.sources.workspace import cached

NULL_PARTITION = "none"
PART = "part"
_MAX_LABEL_LENGTH = 120


class ConcurrentWriteError(RuntimeError):
    """A concurrent commit conflicts with this write. The table was not changed, and the job can be retried."""


class Batch(NamedTuple):
    """An idempotency key. A write is skipped if the same ``writer`` has already committed this batch or a later one."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Manifest:
    """A snapshot of one table version: the partition of each live directory, plus writer metadata in ``notes``."""

    version: int = 0
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.notes.get(batch.writer, -1) >= batch.number

    def folders_of(self, partitions: Collection[str] | None) -> list[str]:
        return [
            folder
            for folder, part in self.folders.items()
            if partitions is None or part in partitions
        ]


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def in_schema(df: DataFrame, schema: str) -> DataFrame:
    """Conform ``df`` to the columns and types of ``schema``, filling missing columns with nulls."""
    empty_df = empty_dataframe(df.sparkSession, schema)
    return df.unionByName(empty_df.drop(*df.columns), allowMissingColumns=True).to(
        empty_df.schema
    )


def text_partition_label(column_name: str) -> Column:
    """Encode a free-text column as a path-safe partition label that distinguishes null from the empty string."""
    encoded = F.replace(F.url_encode(column_name), F.lit("*"), F.lit("%2A"))
    encoded_or_hash = F.when(F.length(encoded) <= _MAX_LABEL_LENGTH, encoded).otherwise(
        F.sha1(column_name)
    )
    return F.concat(F.lit(f"{column_name}-"), encoded_or_hash)


class Table:
    """A table stored at ``path`` and partitioned by the ``partition`` expression.

    One job may append while another rewrites. An instance only deletes files that it wrote, and retains them for
    one version after they are replaced so that in-flight reads can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        schema: str | None = None,
    ):
        self.spark, self.path = spark, path.rstrip("/")
        self._partition, self._schema = partition, schema
        self._files = HadoopFileSystem(spark, path)
        self._replaced: list[str] = []

    def manifest(self) -> Manifest:
        """Load the manifest of the current version."""
        names = self._files.names(f"{self.path}/manifests")
        return (
            Manifest(**self._files.read_json(f"{self.path}/manifests/{names[-1]}"))
            if names
            else Manifest()
        )

    def partitions(self) -> set[str]:
        """Return the labels of the existing partitions."""
        return set(self.manifest().folders.values())

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition labels of the rows in ``df``."""
        return {label for (label,) in df.select(self.label()).distinct().collect()}

    def label(self) -> Column:
        """Return the expression for a row's partition label."""
        return F.coalesce(F.lit(self._partition).cast("string"), F.lit(NULL_PARTITION))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        manifest = self.manifest()
        return self.read_folders(manifest, manifest.folders_of(partitions))

    def read_folders(self, manifest: Manifest, folders: Collection[str]) -> DataFrame:
        """Read the given directories of a table version."""
        return self._scan(manifest, folders).drop(PART)

    def scan(self) -> DataFrame:
        """Read the whole table, including the ``part`` column. Filtering on it prunes partitions."""
        manifest = self.manifest()
        return self._scan(manifest, manifest.folders)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        manifest = self.manifest()
        if manifest.version == 0:
            self.commit(manifest)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` to the table."""
        self.replace(df, (), batch)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        manifest = self.manifest()
        if not manifest.holds(batch):
            self.commit(
                manifest,
                df,
                manifest.folders_of(partitions),
                dict([batch] if batch else []),
            )

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the whole table, or only the given partitions, by applying ``transform`` to the existing rows."""
        manifest = self.manifest()
        if not manifest.holds(batch):
            folders = manifest.folders_of(partitions)
            df = transform(self.read_folders(manifest, folders))
            self.commit(manifest, df, folders, dict([batch] if batch else []))

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Upsert ``changes``, rewriting only the affected partitions as ``merge_fn(existing, changes)``."""
        with cached(changes):
            if affected_partitions := self.partitions_of(changes):
                self.update(
                    lambda existing: merge_fn(existing, changes),
                    affected_partitions,
                    batch,
                )

    def compact(
        self,
        partitions: Collection[str] | None = None,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        after_version: int = 0,
    ) -> None:
        """Compact each partition's small files newer than ``after_version``. Rows change only if ``fold`` is given."""
        manifest = self.manifest()
        candidates = [
            folder
            for folder in manifest.folders_of(partitions)
            if _parse_version(folder) > after_version
        ]
        writes_per_partition = Counter(
            manifest.folders[folder] for folder in candidates
        )
        if folders := [
            folder
            for folder in candidates
            if writes_per_partition[manifest.folders[folder]] > 1
        ]:
            df = self._scan(manifest, folders)
            self.commit(
                manifest,
                fold(df.drop(PART)) if fold else df.hint("rebalance", PART),
                folders,
            )

    def commit(
        self,
        base: Manifest,
        df: DataFrame | None = None,
        drop: Collection[str] = (),
        metadata: Mapping | None = None,
    ) -> None:
        """Add ``df``, remove the ``drop`` directories and set ``metadata``, checking for conflicts since ``base``."""
        if df is not None and PART not in df.columns:
            df = self._laid_out(df)
        added = {} if df is None else self._write(df, base.version + 1)
        dropped, metadata, current = set(drop), dict(metadata or {}), self.manifest()
        if dropped - current.folders.keys() or any(
            current.notes.get(key) != base.notes.get(key) for key in metadata
        ):
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {base.version}"
            )
        retained = {
            folder: part
            for folder, part in current.folders.items()
            if folder not in dropped
        }
        schema = current.schema if df is None else df.drop(PART).schema.jsonValue()
        manifest = Manifest(
            current.version + 1, schema, retained | added, current.notes | metadata
        )
        self._files.create_json(self._manifest_path(manifest), asdict(manifest))
        self.release_replaced()
        self._replaced = [
            self._manifest_path(current),
            *(self._in_use(current) - self._in_use(manifest)),
        ]

    def release_replaced(self) -> None:
        """Delete the files that this instance wrote and has since replaced."""
        while self._replaced:
            self._files.release(self._replaced.pop())

    def live_folders(self) -> list[str]:
        """List the Parquet directories of the current version, for readers outside Spark."""
        return sorted(f"{self.path}/{folder}" for folder in self.manifest().folders)

    def unused_folders(self) -> list[str]:
        """List orphaned directories from earlier runs. They can be deleted while no job is writing."""
        in_use = self._in_use(self.manifest())
        data_dirs = {
            f"{self.path}/{name}"
            for name in self._files.names(self.path)
            if name.startswith("data=")
        }
        partition_dirs = {
            f"{data_dir}/{name}"
            for data_dir in data_dirs & in_use
            for name in self._files.names(data_dir)
        }
        return sorted((data_dirs | partition_dirs) - in_use)

    def _scan(self, manifest: Manifest, folders: Collection[str]) -> DataFrame:
        if self._schema:
            schema = f"{self._schema}, {PART} string"
        elif manifest.schema:
            schema = StructType.fromJson(manifest.schema).add(PART, "string")
        else:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in folders)).drop("data")

    def _laid_out(self, df: DataFrame) -> DataFrame:
        labelled_df = (in_schema(df, self._schema) if self._schema else df).withColumn(
            PART, self.label()
        )
        # Rebalancing gives small partitions one file each and splits large ones over many tasks.
        return (
            labelled_df
            if self._partition is None
            else labelled_df.hint("rebalance", PART)
        )

    def _write(self, labelled_df: DataFrame, version: int) -> dict[str, str]:
        target = self._files.new_folder(self.path, f"data={version}")
        name = target.rpartition("/")[2]
        labelled_df.write.parquet(target, partitionBy=PART)
        return {
            f"{name}/{part}": unquote(part.removeprefix(f"{PART}="))
            for part in self._files.names(target)
        }

    def _in_use(self, manifest: Manifest) -> set[str]:
        """Return the partition directories referenced by ``manifest``, along with their parent directories."""
        return {
            f"{self.path}/{name}"
            for folder in manifest.folders
            for name in (folder, folder.partition("/")[0])
        }

    def _manifest_path(self, manifest: Manifest) -> str:
        return f"{self.path}/manifests/{manifest.version:012d}.json"


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("data=").partition("-")[0])
