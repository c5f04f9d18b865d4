"""Publishing, decoding and audit queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.time import format_iso, utc_day
from hazeline.ingest import audits, messages, responses
from hazeline.schema import POLLUTANTS, QUARANTINE
from hazeline.sources.dataset import Dataset
from hazeline.sources.table import Table
from hazeline.sources.topic import FolderTopic
from hazeline.sources.warehouse import ParquetWarehouse
from hazeline.sources.workspace import create_workspace


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish successful polls to a new topic, then read back and decode its messages."""
    dataset = Dataset(spark, data_dir)
    topic = FolderTopic(spark, create_workspace(spark, "topic"))
    responses.publish(dataset.responses, dataset.cities, topic)
    return messages.decode(topic.read()).select(
        F.col("msg_offset").alias("poll_id"),
        "city_id",
        "city_name",
        format_iso("ts").alias("ts_text"),
        "aqi",
        *POLLUTANTS,
        F.col("payload").cast("string").alias("message"),
    )


def failed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return polls that produced no reading, with their failure reasons."""
    dataset = Dataset(spark, data_dir)
    return responses.get_failed_polls(dataset.responses, dataset.cities)


def backfill_response_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all readings from logged responses, including earlier hours, deduplicated by city and timestamp."""
    dataset = Dataset(spark, data_dir)
    table = Table(spark, create_workspace(spark, "response-history"), utc_day())
    table.replace(responses.recover_history(dataset.responses, dataset.cities))
    return table.read()


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into typed columns without validation or rounding."""
    decoded = messages.decode(Dataset(spark, data_dir).messages)
    return decoded.select(
        "msg_offset", "city_id", "city_name", "ts", "aqi", *POLLUTANTS
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine messages that fail validation, or raise on the first one in ``strict`` mode."""
    dataset = Dataset(spark, data_dir)
    warehouse = ParquetWarehouse(spark, create_workspace(spark, "quarantine"))
    warehouse.append(
        QUARANTINE,
        messages.refused(
            messages.validate_messages(dataset.messages, dataset.cities), strict
        ),
    )
    return (
        warehouse.read(QUARANTINE)
        .withColumn("payload_bytes", F.length("payload"))
        .drop("payload")
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, stored readings, rejected messages and alerts per 30-second arrival-time window."""
    dataset = Dataset(spark, data_dir)
    return audits.counts_per_batch(dataset.messages, dataset.cities)


def city_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city IDs and names in messages that do not match the city dimension."""
    dataset = Dataset(spark, data_dir)
    return audits.find_city_mismatches(dataset.messages, dataset.cities)


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types that producers send each day to detect schema drift."""
    return audits.detect_schema_drift(Dataset(spark, data_dir).messages)


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag and out-of-order message counts per city."""
    return audits.lag_per_city(Dataset(spark, data_dir).messages)


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive failed polls per city, with their recovery times."""
    return audits.find_outages(Dataset(spark, data_dir).responses)
