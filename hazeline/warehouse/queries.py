"""Warehouse setup and maintenance queries, run on working copies of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.time import utc_day
from hazeline.ingest.messages import extract_city_readings
from hazeline.schema import ALERTS, CITIES, READINGS, TableSpec
from hazeline.sources.dataset import Dataset
from hazeline.sources.replay import split_by_key_range
from hazeline.sources.table import Batch, Table
from hazeline.sources.warehouse import ParquetWarehouse
from hazeline.sources.workspace import create_workspace
from hazeline.warehouse import cities, history, setup
from hazeline.warehouse.rollups import DailyRollup, Retention


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a warehouse from historical data twice to exercise idempotency, then describe its tables."""
    warehouse = ParquetWarehouse(spark, create_workspace(spark, "warehouse"))
    for _ in range(2):
        setup.initialise(warehouse, Dataset(spark, data_dir))
    return setup.describe(warehouse)


def seed_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the city roster into the dimension and return the outcome of each line."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_working_copy(dataset, CITIES)
    return cities.seed(
        warehouse, dataset.roster, warehouse.side_table("roster_refused")
    )


def update_city_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the roster's coordinate corrections and return the dimension with changed cities flagged."""
    dataset = Dataset(spark, data_dir)
    dimension = _create_working_copy(dataset, CITIES).table(CITIES)
    cities.correct_coordinates(dimension, dataset.roster)
    coordinates = F.struct(*cities.COORDINATE_COLUMNS)
    before_df = dataset.cities.select("city_id", coordinates.alias("before"))
    return (
        dimension.read()
        .join(before_df, "city_id")
        .withColumn("moved", coordinates != F.col("before"))
        .drop("before")
    )


def merge_messages_into_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's readings into a fact table with one row per city and timestamp."""
    dataset = Dataset(spark, data_dir)
    target = Table(spark, create_workspace(spark, "keyed-facts"), utc_day())
    target.replace(history.keyed_facts(dataset.readings))
    history.upsert_readings(
        target, extract_city_readings(dataset.messages, dataset.cities)
    )
    return target.read()


def compact_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the reading history without the duplicates left by replays and resends."""
    target = Table(spark, create_workspace(spark, "compacted-facts"), utc_day())
    target.replace(history.drop_duplicate_readings(Dataset(spark, data_dir).readings))
    return target.read()


def mirror_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the mirror's missing readings and return row counts for both stores per city and day."""
    return _backfill_and_count(Dataset(spark, data_dir), READINGS)


def mirror_alert_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the mirror's missing alerts and return row counts for both stores per city and day."""
    return _backfill_and_count(Dataset(spark, data_dir), ALERTS)


def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily PM2.5 rollup of the history, then update it from the topic in two incremental batches."""
    dataset = Dataset(spark, data_dir)
    rollup = DailyRollup(spark, create_workspace(spark, "daily-rollup"))
    rollup.add(dataset.readings, Batch("history"))
    for batch_number, messages_df in enumerate(
        split_by_key_range(dataset.messages, "msg_offset", 2)
    ):
        rollup.add(
            extract_city_readings(messages_df, dataset.cities),
            Batch("topic", batch_number),
        )
    return rollup.read()


def expire_old_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain the last week's readings, archive older ones as hourly aggregates, and return daily totals per tier."""
    retention = Retention(_create_working_copy(Dataset(spark, data_dir), READINGS))
    retention.expire()
    return retention.daily_totals().drop("max_aqi")


def _backfill_and_count(dataset: Dataset, spec: TableSpec) -> DataFrame:
    mirror = _create_working_copy(dataset.mirror(spec), spec)
    diff_df = history.backfill_mirror(dataset.read(spec), mirror, spec)
    after_df = mirror.read(spec).select(
        "city_id", utc_day().alias("utc_day"), F.lit(1).alias("mirror_rows_after")
    )
    combined_df = diff_df.unionByName(after_df, allowMissingColumns=True)
    return combined_df.groupBy("city_id", "utc_day").agg(
        *(F.zeroifnull(F.sum(c)).alias(c) for c in combined_df.columns[2:])
    )


def _create_working_copy(dataset: Dataset, spec: TableSpec) -> ParquetWarehouse:
    warehouse = ParquetWarehouse(
        dataset.spark, create_workspace(dataset.spark, "warehouse")
    )
    warehouse.append(spec, dataset.read(spec))
    return warehouse
