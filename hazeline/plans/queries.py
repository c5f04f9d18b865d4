"""The end-to-end pipeline and recovery drills, run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.time import DAY, time_bucket
from hazeline.plans import drills
from hazeline.plans.pipeline import run_pipeline
from hazeline.schema import CITIES, QUARANTINE, READINGS
from hazeline.sources.dataset import Dataset
from hazeline.sources.replay import feed_batches, split_by_key_range
from hazeline.sources.topic import FolderTopic, TopicDump
from hazeline.sources.warehouse import ParquetWarehouse
from hazeline.sources.workspace import materialize, create_workspace
from hazeline.streaming.ingest import Ingest
from hazeline.warehouse import quarantine

IMMEDIATE_TRIGGER = "0 seconds"


def responses_to_city_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the poll log via the topic into a warehouse seeded with history, and return each city's status."""
    data = Dataset(spark, data_dir)
    topic, warehouse, work_dir = _create_ingest_environment(data)
    warehouse.append(READINGS, data.readings)
    return run_pipeline(data.responses, topic, warehouse, work_dir)


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the ingest job between a batch's readings and alerts writes, restart it twice, and return daily totals."""
    data = Dataset(spark, data_dir)
    topic, warehouse, work_dir = _create_ingest_environment(data)
    batches = split_by_key_range(data.messages, "msg_offset", 3)
    for batch in batches:
        topic.append(batch)
        if drills.stop_between_writes(topic, warehouse, work_dir):
            break
    resumed = Ingest(spark, topic, warehouse, work_dir)
    feed_batches(resumed.start(resumed.stream(), IMMEDIATE_TRIGGER), topic, batches)
    Ingest(spark, topic, warehouse, work_dir).run()
    return drills.compute_daily_totals(warehouse)


def ingest_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a consumer after the topic's first day, stop and restart it, and return the readings it stored."""
    data = Dataset(spark, data_dir)
    topic, warehouse, work_dir = _create_ingest_environment(data)
    arrival_day = time_bucket("broker_ts", DAY)
    is_backlog = arrival_day == F.lit(data.messages.agg(F.min(arrival_day)).first()[0])
    live_batch, downtime_batch = split_by_key_range(
        data.messages.filter(~is_backlog), "msg_offset", 2
    )

    topic.append(data.messages.filter(is_backlog))
    ingest = Ingest(spark, topic, warehouse, work_dir, from_latest=True)
    feed_batches(ingest.start(ingest.stream(), IMMEDIATE_TRIGGER), topic, [live_batch])
    topic.append(downtime_batch)
    Ingest(spark, topic, warehouse, work_dir, from_latest=True).run()
    return warehouse.read(READINGS).select("msg_offset", "city_id", "ts", "aqi", "pm25")


def ingest_mirrored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a primary, an unwritable mirror and a healthy mirror, and summarise each target."""
    data = Dataset(spark, data_dir)
    _, primary, work_dir = _create_ingest_environment(data)
    mirrors = {
        "broken_mirror": drills.create_unwritable_warehouse(
            spark, f"{work_dir}/broken-mirror"
        ),
        "mirror": ParquetWarehouse(spark, f"{work_dir}/mirror"),
    }
    ingest = Ingest(
        spark,
        TopicDump(spark, data.path("reading_messages")),
        primary,
        work_dir,
        mirrors=mirrors,
    )
    ingest.run()
    return drills.summarise_ingest_targets(ingest)


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, register unknown cities, replay the quarantined messages, and return the outcome of each."""
    data = Dataset(spark, data_dir)
    _, warehouse, work_dir = _create_ingest_environment(data)
    Ingest(
        spark, TopicDump(spark, data.path("reading_messages")), warehouse, work_dir
    ).run()
    initially_quarantined = materialize(
        warehouse.read(QUARANTINE).select("msg_offset", "city_id")
    )
    quarantine.register_unknown_cities(warehouse)
    quarantine.replay(warehouse)
    return quarantine.get_replay_outcomes(warehouse, initially_quarantined)


def _create_ingest_environment(
    data: Dataset,
) -> tuple[FolderTopic, ParquetWarehouse, str]:
    """Create an empty topic, a warehouse seeded with only the cities, and a working directory for the ingest job."""
    work_dir = create_workspace(data.spark, "ingest")
    warehouse = ParquetWarehouse(data.spark, f"{work_dir}/warehouse")
    warehouse.append(CITIES, data.cities)
    return FolderTopic(data.spark, f"{work_dir}/topic"), warehouse, work_dir
