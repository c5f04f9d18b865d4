"""Pre-aggregated tables used in place of the raw readings."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.time import HOUR, period_start, utc_day
from hazeline.operators.summary import Summary
from hazeline.schema import POLLUTANTS, READINGS, Field
from hazeline.sources.table import Batch, Table
from hazeline.sources.warehouse import ParquetWarehouse

DAILY_SUMMARY = Summary(Field("utc_day", "date"), ("pm25",))
HOURLY_ARCHIVE = Summary(Field("hour_start", "timestamp"), POLLUTANTS)


class DailyRollup:
    """A PM2.5 rollup table per city and UTC day, updated incrementally with new and late-arriving readings."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, F.col("utc_day"), DAILY_SUMMARY.schema)

    def add(self, readings_df: DataFrame, batch_id: Batch) -> None:
        """Merge readings into their daily aggregates. A ``batch_id`` that was already applied is ignored."""
        dated_df = readings_df.filter("city_id is not null").withColumn(
            "utc_day", utc_day()
        )
        self._table.merge(DAILY_SUMMARY.of(dated_df), DAILY_SUMMARY.combine, batch_id)

    def read(self) -> DataFrame:
        """Return the reading count and the count, mean and maximum of valid PM2.5 values per city and day."""
        return self._table.read().select(
            *DAILY_SUMMARY.keys,
            "readings",
            "pm25_values",
            DAILY_SUMMARY.mean("pm25"),
            "pm25_max",
        )


class Retention:
    """Limits the size of the readings table by rolling expired days up into an hourly archive."""

    def __init__(self, warehouse: ParquetWarehouse):
        self.live = warehouse.table(READINGS)
        self.archive = warehouse.side_table(
            "hourly_archive", utc_day("hour_start"), HOURLY_ARCHIVE.schema
        )

    def expire(self, retention_days: int = 7, today: date | None = None) -> None:
        """Archive readings older than the ``retention_days`` days ending on ``today`` (default: the latest stored day).

        A run interrupted between archiving and deletion is completed first, so nothing is archived twice.
        """
        self.remove_archived()
        self.archive_expired(retention_days, today)
        self.remove_archived()

    def archive_expired(
        self, retention_days: int = 7, today: date | None = None
    ) -> None:
        """Merge expired days into the archive, recording their source folders in the same commit."""
        live_manifest = self.live.manifest()
        archive_manifest = self.archive.manifest()
        days = set(live_manifest.folders.values())
        if not days:
            return
        cutoff_date = (today or date.fromisoformat(max(days))) - timedelta(
            days=retention_days - 1
        )
        if expired_days := {day for day in days if day < cutoff_date.isoformat()}:
            source_folders = live_manifest.folders_of(expired_days)
            archive_folders = archive_manifest.folders_of(expired_days)
            hourly_df = self._hourly(
                self.live.read_folders(live_manifest, source_folders)
            )
            merged_df = HOURLY_ARCHIVE.combine(
                self.archive.read_folders(archive_manifest, archive_folders), hourly_df
            )
            self.archive.commit(
                archive_manifest,
                merged_df,
                archive_folders,
                {"sources": source_folders},
            )

    def remove_archived(self) -> None:
        """Drop already archived folders from the live table."""
        live_manifest = self.live.manifest()
        if archived_folders := live_manifest.folders.keys() & set(
            self.archive.manifest().notes.get("sources", ())
        ):
            self.live.commit(live_manifest, drop=archived_folders)
            self.live.release_replaced()

    def daily_totals(self) -> DataFrame:
        """Return the stored row count, underlying reading count and PM2.5 statistics per UTC day and tier."""

        def aggregate_tier(
            name: str, summary_df: DataFrame, stored_rows: Column
        ) -> DataFrame:
            return summary_df.groupBy("utc_day", F.lit(name).alias("tier")).agg(
                stored_rows.alias("stored_rows"), *DAILY_SUMMARY.totals()
            )

        live_df = DAILY_SUMMARY.of(self.live.read().withColumn("utc_day", utc_day()))
        archive_df = self.archive.read().withColumn("utc_day", utc_day("hour_start"))
        return aggregate_tier("live", live_df, F.sum("readings")).unionByName(
            aggregate_tier("archive", archive_df, F.count("*"))
        )

    @staticmethod
    def _hourly(readings_df: DataFrame) -> DataFrame:
        return HOURLY_ARCHIVE.of(
            readings_df.withColumn("hour_start", period_start("ts", HOUR))
        )
