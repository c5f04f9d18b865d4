"""Kafka and file-based sources for the readings topic. Both stream ``msg_offset, broker_ts, payload``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.schema import TOPIC_SCHEMA
from hazeline.sources.files import HadoopFileSystem
from hazeline.sources.table import empty_dataframe

MAX_KAFKA_PARTITIONS = 1 << 16

# Maximum input size per micro-batch. A larger backlog is split across several micro-batches.
BATCH_BYTES = 16 << 30
BATCH_MESSAGES = 100_000_000

Position = int | str | None


class Feed(Protocol):
    """A source that can be read as a streaming DataFrame."""

    def end(self) -> Position:
        """Return a start position that skips all existing messages."""

    def stream(self, start: Position = None) -> DataFrame:
        """Stream rows from ``start``, or from the beginning if it is None."""


class Topic(Feed, Protocol):
    """A stream source that producers can append to."""

    def send(self, messages_df: DataFrame) -> None:
        """Publish rows with the columns ``poll_id``, ``city_id``, ``ts_text`` and ``message`` (a string)."""


class FolderLog:
    """An append-only log of Parquet segments. Concurrent writers are not supported.

    ``batch_bytes`` limits the bytes read per micro-batch. Pass None if the writer controls the batch size itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        batch_bytes: int | None = BATCH_BYTES,
    ):
        self.spark, self.path = spark, path
        self._limits = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        self._empty = empty_dataframe(spark, schema)
        self._files = HadoopFileSystem(spark, path)

    def append(self, df: DataFrame) -> None:
        """Atomically append ``df`` as a new segment."""
        staging_path = self._files.new_folder(self.path, "_segment")
        df.select(*self._empty.columns).write.parquet(staging_path)
        self._files.reveal(staging_path, f"{self.path}/segment={self.end()}")

    def end(self) -> int:
        """Return the next segment number."""
        return max(
            (
                int(name.removeprefix("segment=")) + 1
                for name in self._files.names(self.path)
            ),
            default=0,
        )

    def read(self, start: int = 0) -> DataFrame:
        """Read the existing rows from segment ``start`` onward."""
        if not self.end():
            return self._empty
        segments_df = self.spark.read.schema(self._empty.schema).parquet(self.path)
        return segments_df.filter(F.col("segment") >= start).drop("segment")

    def stream(self, start: Position = None) -> DataFrame:
        if not self.end():
            self.append(self._empty)
        schema = self._empty.withColumn("segment", F.lit(0)).schema
        segments_df = (
            self.spark.readStream.schema(schema)
            .options(**self._limits)
            .parquet(self.path)
        )
        return segments_df.filter(F.col("segment") >= (start or 0)).drop("segment")


class FolderTopic(FolderLog):
    """The readings topic, backed by a directory of Parquet segments."""

    def __init__(
        self, spark: SparkSession, path: str, batch_bytes: int | None = BATCH_BYTES
    ):
        super().__init__(spark, path, TOPIC_SCHEMA, batch_bytes)

    def send(self, messages_df: DataFrame) -> None:
        """Append messages with ``poll_id`` as the offset, so resending a poll log adds only the new polls."""
        records_df = messages_df.select(
            F.col("poll_id").alias("msg_offset"),
            F.current_timestamp().alias("broker_ts"),
            F.col("message").cast("binary").alias("payload"),
        )
        if self.end():
            # The range filter is pushed down to the scan, which uses file statistics to skip unrelated segments.
            min_id, max_id = messages_df.agg(F.min("poll_id"), F.max("poll_id")).first()
            records_df = records_df.join(
                self.read().filter(F.col("msg_offset").between(min_id, max_id)),
                "msg_offset",
                "left_anti",
            )
        self.append(records_df)


@dataclass(frozen=True)
class TopicDump:
    """A Parquet file or directory of topic records, streamed in place."""

    spark: SparkSession
    path: str
    batch_bytes: int = BATCH_BYTES

    def end(self) -> Position:
        return (
            self.spark.read.schema(TOPIC_SCHEMA)
            .parquet(self.path)
            .agg(F.max("msg_offset") + 1)
            .first()[0]
        )

    def stream(self, start: Position = None) -> DataFrame:
        # The file stream source requires a directory or glob, so wrap a single file name in a glob pattern.
        parent, separator, name = self.path.rpartition("/")
        source_path = (
            self.path
            if HadoopFileSystem(self.spark, self.path).is_folder(self.path)
            else f"{parent}{separator}{{{name}}}"
        )
        reader = self.spark.readStream.schema(TOPIC_SCHEMA).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        records_df = reader.parquet(source_path)
        return (
            records_df
            if start is None
            else records_df.filter(F.col("msg_offset") >= start)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """The readings topic on Kafka, with at-least-once delivery. Requires the ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    batch_messages: int = BATCH_MESSAGES

    def end(self) -> Position:
        """Return ``"latest"``, which Spark resolves to offsets and checkpoints when a consumer first starts."""
        return "latest"

    def stream(self, start: Position = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        reader = reader.option("maxOffsetsPerTrigger", self.batch_messages)
        records_df = reader.load(
            subscribe=self.name, startingOffsets=start or "earliest", **self.options
        )
        return from_kafka_records(records_df)

    def send(self, messages_df: DataFrame) -> None:
        writer = (
            to_kafka_records(messages_df)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
        )
        writer.save(topic=self.name, **self.options)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the topic schema, encoding partition and offset as a unique ``msg_offset``."""
    return records_df.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").alias("payload"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records keyed by city and timestamp.

    This key keeps all versions of a reading in order on one partition and avoids skew from high-volume cities.
    """
    return messages_df.select(
        F.concat_ws("@", "city_id", "ts_text").alias("key"),
        F.col("message").alias("value"),
    )
