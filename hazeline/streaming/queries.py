"""Queries that run the streaming jobs to completion over a directory of input tables."""

from itertools import zip_longest
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.measures import is_critical
from hazeline.schema import ALERTS, CITIES, READINGS
from hazeline.sources.dataset import Dataset
from hazeline.sources.replay import split_by_key_range
from hazeline.sources.topic import FolderLog, TopicDump
from hazeline.sources.warehouse import ParquetWarehouse
from hazeline.sources.workspace import create_workspace
from hazeline.streaming.alerts import AlertContext, TopAlertSources
from hazeline.streaming.consumer import Consumer
from hazeline.streaming.ingest import Ingest
from hazeline.streaming.readings import (
    HealthAdvisories,
    HourlyMeans,
    LatestReadings,
    UniqueReadings,
)
from hazeline.streaming.spells import AlertIncidents, ReportingGaps

# Minimum number of batches used to replay a stored table.
NUM_REPLAY_BATCHES = 3

View = TypeVar("View", bound=Consumer)


def ingest_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into an empty warehouse and return the stored facts."""
    return (
        _ingest_into_warehouse(Dataset(spark, data_dir))
        .read(READINGS)
        .select("msg_offset", *READINGS.columns)
    )


def ingest_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into an empty warehouse and return the stored alerts."""
    return (
        _ingest_into_warehouse(Dataset(spark, data_dir))
        .read(ALERTS)
        .select("msg_offset", "rule_name", *ALERTS.columns)
    )


def live_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the latest reading for each city."""
    dataset = Dataset(spark, data_dir)
    return _replay_through_view(
        LatestReadings(spark, create_workspace(spark, "latest"), dataset),
        dataset.messages,
    ).read()


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means per city from the topic, excluding readings that arrived more than an hour late."""
    dataset = Dataset(spark, data_dir)
    return _replay_through_view(
        HourlyMeans(spark, create_workspace(spark, "hourly-means"), dataset),
        dataset.messages,
    ).read()


def stream_health_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-hour windows in which most of a city's AQI readings (at least two) exceeded the limit."""
    dataset = Dataset(spark, data_dir)
    return _replay_through_view(
        HealthAdvisories(spark, create_workspace(spark, "advisories"), dataset),
        dataset.messages,
    ).read()


def stream_unique_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's readings by city and timestamp."""
    dataset = Dataset(spark, data_dir)
    return _replay_through_view(
        UniqueReadings(spark, create_workspace(spark, "unique-readings"), dataset),
        dataset.messages,
    ).read()


def stream_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the alert stream into incidents per city."""
    view = AlertIncidents(spark, create_workspace(spark, "incidents"))
    return _replay_through_view(
        view, Dataset(spark, data_dir).alerts, *view.COLUMNS
    ).read()


def stream_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in each city's stream of readings."""
    view = ReportingGaps(spark, create_workspace(spark, "gaps"))
    return _replay_through_view(
        view, Dataset(spark, data_dir).readings, *view.COLUMNS
    ).read()


def approx_top_alert_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which (city, pollutant) pairs account for at least 0.5% of the alert stream."""
    view = TopAlertSources(spark, create_workspace(spark, "top-sources"))
    return _replay_through_view(
        view, Dataset(spark, data_dir).alerts, *view.SOURCE
    ).read()


def stream_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each critical alert to its full reading from a separate stream."""
    dataset = Dataset(spark, data_dir)
    view = AlertContext(spark, create_workspace(spark, "alert-context"))
    critical_df = dataset.alerts.filter(is_critical()).select(
        *view.ALERT, "alert_level"
    )
    alert_log = FolderLog(spark, f"{view.home}/alert-log", critical_df.schema)
    reading_log = FolderLog(spark, f"{view.home}/reading-log", dataset.readings.schema)
    batches_per_log = split_by_key_range(
        critical_df, ALERTS.key, NUM_REPLAY_BATCHES
    ), split_by_key_range(dataset.readings, READINGS.key, NUM_REPLAY_BATCHES)
    for batch_pair in zip_longest(*batches_per_log):
        for log, batch_df in zip((alert_log, reading_log), batch_pair, strict=True):
            if batch_df is not None:
                log.append(batch_df)
        view.drain(view.combine(alert_log.stream(), reading_log.stream()))
    return view.read()


def _ingest_into_warehouse(dataset: Dataset) -> ParquetWarehouse:
    workspace_dir = create_workspace(dataset.spark, "ingest")
    warehouse = ParquetWarehouse(dataset.spark, f"{workspace_dir}/warehouse")
    warehouse.append(CITIES, dataset.cities)
    Ingest(
        dataset.spark,
        TopicDump(dataset.spark, dataset.path("reading_messages")),
        warehouse,
        workspace_dir,
    ).run()
    return warehouse


def _replay_through_view(view: View, df: DataFrame, *columns: str) -> View:
    """Replay ``df``, optionally projected to ``columns``, through ``view``, restarting the query for each batch.

    The input is split into ranges of its first column, and each range is processed as one micro-batch.
    """
    schema = df.select(*columns or df.columns).schema
    log = FolderLog(df.sparkSession, f"{view.home}/log", schema, batch_bytes=None)
    for batch_df in split_by_key_range(df, df.columns[0], NUM_REPLAY_BATCHES):
        log.append(batch_df)
        view.drain(log.stream())
    return view
