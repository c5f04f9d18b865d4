"""Fault injection for the ingest job, and reconciliation totals to verify that it recovers."""

from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.measures import is_critical
from hazeline.functions.time import utc_day
from hazeline.schema import ALERTS, READINGS, TableSpec
from hazeline.sources.files import HadoopFileSystem
from hazeline.sources.table import Batch
from hazeline.sources.topic import Feed
from hazeline.sources.warehouse import ParquetWarehouse, Store
from hazeline.streaming.ingest import Ingest


class PlannedStop(RuntimeError):
    """Raised deliberately to simulate a failure during a recovery drill."""


class _FailBeforeAlertsWarehouse(ParquetWarehouse):
    def append(
        self, spec: TableSpec, df: DataFrame, batch: Batch | None = None
    ) -> None:
        super().append(spec, df, batch)
        if spec is READINGS:
            raise PlannedStop(f"stopped after the facts of {batch}")


def stop_between_writes(
    topic: Feed, warehouse: ParquetWarehouse, work_dir: str
) -> bool:
    """Run the ingest job and inject a failure after its next readings write. Return whether it was triggered."""
    try:
        Ingest(
            warehouse.spark,
            topic,
            _FailBeforeAlertsWarehouse(warehouse.spark, warehouse.path),
            work_dir,
        ).run()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
        return True
    return False


def create_unwritable_warehouse(spark: SparkSession, path: str) -> ParquetWarehouse:
    """Create a warehouse whose writes fail because its parent path is a regular file."""
    HadoopFileSystem(spark, path).create_json(path, {})
    return ParquetWarehouse(spark, f"{path}/warehouse")


def compute_daily_totals(store: Store) -> DataFrame:
    """Count readings and alerts and sum PM2.5 per city and day, to detect missing or duplicate rows."""
    readings = store.read(READINGS).select("city_id", "ts", "record_id", "pm25")
    alerts = store.read(ALERTS).select("city_id", "ts", "alert_id", "alert_level")
    return (
        readings.unionByName(alerts, allowMissingColumns=True)
        .groupBy("city_id", utc_day().alias("utc_day"))
        .agg(
            F.count("record_id").alias("facts"),
            F.count("alert_id").alias("alerts"),
            F.count_if(is_critical()).alias("critical_alerts"),
            F.sum("pm25").alias("pm25_sum"),
        )
    )


def summarise_ingest_targets(ingest: Ingest) -> DataFrame:
    """Return the write status, row count, city count and latest timestamp per ingest target and fact table."""
    table_stats = [
        store.read(spec).agg(
            F.lit(name).alias("target"),
            F.lit(spec.name).alias("table_name"),
            F.lit(
                "failed" if (name, spec.name) in ingest.mirror_failures else "ok"
            ).alias("status"),
            F.count("*").alias("stored_rows"),
            F.count_distinct("city_id").alias("cities"),
            F.max("ts").alias("newest_ts"),
        )
        for name, store in {"primary": ingest.primary, **ingest.mirrors}.items()
        for spec in (READINGS, ALERTS)
    ]
    return reduce(DataFrame.unionByName, table_stats)
