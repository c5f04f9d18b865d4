"""End-to-end pipeline from provider responses through the topic and warehouse to current air quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.dashboard.panels import cards
from hazeline.ingest.responses import publish
from hazeline.schema import ALERTS, CITIES, READINGS
from hazeline.sources.topic import Topic
from hazeline.sources.warehouse import Warehouse
from hazeline.streaming.ingest import Ingest


def run_pipeline(
    responses: DataFrame, topic: Topic, warehouse: Warehouse, work_dir: str
) -> DataFrame:
    """Publish a poll log, ingest the topic, and return each city's status from the stored tables."""
    publish(responses, warehouse.read(CITIES), topic)
    Ingest(responses.sparkSession, topic, warehouse, work_dir).run()
    return get_city_status(warehouse)


def get_city_status(warehouse: Warehouse) -> DataFrame:
    """Return each city's latest reading, total reading count, and counts of readings and alerts from the topic."""
    counts = {"readings": F.count("*"), "new_readings": F.count("msg_offset")}
    alert_counts = (
        warehouse.read(ALERTS)
        .groupBy("city_id")
        .agg(F.count("msg_offset").alias("new_alerts"))
    )
    return (
        cards(warehouse.read(READINGS), warehouse.read(CITIES), ("aqi", "pm25"), counts)
        .select("city_id", "city_name", "ts", "aqi", "aqi_label", "pm25", *counts)
        .join(alert_counts, "city_id", "left")
        .fillna(0, ["new_alerts"])
    )
