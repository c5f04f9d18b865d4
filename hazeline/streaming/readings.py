"""Live views of the readings topic."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.dashboard.panels import CARD_MEASURES
from hazeline.functions.time import (
    HOUR,
    time_bucket,
    period_start,
    seconds_between,
    utc_day,
)
from hazeline.ingest.messages import extract_city_readings
from hazeline.operators.latest import first_per_key, last_per_key
from hazeline.operators.summary import Summary
from hazeline.schema import CITIES, LIMITS, MEASURES, MEASURES_SCHEMA, Field
from hazeline.sources.table import Batch, Table
from hazeline.sources.warehouse import Store
from hazeline.sources.workspace import cached
from hazeline.streaming.consumer import Consumer
from hazeline.streaming.state import MergeOnReadTable


class ReadingView(Consumer):
    """Base class for views over valid messages from the cities in ``store``."""

    def __init__(self, home: str, store: Store):
        super().__init__(home)
        self.store = store

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        cities_df = self.store.read(CITIES)
        self.update(extract_city_readings(batch_df, cities_df), cities_df, batch)

    @abstractmethod
    def update(
        self, readings_df: DataFrame, cities_df: DataFrame, batch: Batch
    ) -> None:
        """Update the view with the readings from one micro-batch."""


class LatestReadings(ReadingView):
    """Tracks the latest reading for each city. A late message never overwrites a more recent reading."""

    SCHEMA = f"city_id bigint, city_name string, msg_offset bigint, ts timestamp, {MEASURES_SCHEMA}"

    def __init__(self, spark: SparkSession, home: str, store: Store):
        super().__init__(home, store)
        table = Table(spark, f"{home}/latest", schema=self.SCHEMA)
        self._latest = MergeOnReadTable(table, lambda df: self._newest(df, "city_name"))

    def update(
        self, readings_df: DataFrame, cities_df: DataFrame, batch: Batch
    ) -> None:
        self._latest.add(
            self._newest(readings_df).join(
                cities_df.select("city_id", "city_name"), "city_id"
            ),
            batch,
        )

    @staticmethod
    def _newest(df: DataFrame, *extra_columns: str) -> DataFrame:
        return last_per_key(
            df, ["city_id"], ["ts", "msg_offset"], [*MEASURES, *extra_columns]
        )

    def read(self) -> DataFrame:
        return self._latest.read().select(
            "city_id", "city_name", "msg_offset", "ts", *CARD_MEASURES
        )


class HourlyMeans(ReadingView):
    """Computes hourly means per city. Messages sent over ``grace_seconds`` after their event time go to ``too_late``."""

    SUMMARY = Summary(Field("hour_start", "timestamp"), ("pm25", "pm10", "no2"))

    def __init__(
        self, spark: SparkSession, home: str, store: Store, grace_seconds: int = HOUR
    ):
        super().__init__(home, store)
        self.grace_seconds = grace_seconds
        self.too_late = MergeOnReadTable(
            Table(spark, f"{home}/too_late", utc_day("broker_ts"))
        )
        hourly_table = Table(
            spark, f"{home}/hours", utc_day("hour_start"), self.SUMMARY.schema
        )
        self._hours = MergeOnReadTable(hourly_table, self.SUMMARY.add_up)

    def update(
        self, readings_df: DataFrame, cities_df: DataFrame, batch: Batch
    ) -> None:
        is_late = seconds_between("ts", "broker_ts") > self.grace_seconds
        with cached(readings_df):
            self.too_late.add(readings_df.filter(is_late), batch)
            on_time_df = readings_df.filter(~is_late).withColumn(
                "hour_start", period_start("ts", HOUR)
            )
            self._hours.add(self.SUMMARY.of(on_time_df), batch)

    def read(self) -> DataFrame:
        mean_columns = map(self.SUMMARY.mean, self.SUMMARY.pollutants)
        return self._hours.read().select(
            *self.SUMMARY.keys, "readings", *mean_columns, "max_aqi"
        )


class HealthAdvisories(ReadingView):
    """Tracks sliding windows in which more than half of a city's AQI readings, and at least two, exceed the limit.

    An advisory is deleted from the table if later readings invalidate it.
    """

    PERIOD = ["city_id", "period_start"]
    COUNTS = ["readings", "bad_readings"]

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        store: Store,
        hours: int = 3,
        limit: int = LIMITS["aqi"],
    ):
        super().__init__(home, store)
        self.hours, self.limit = hours, limit
        period_schema = "city_id bigint, period_start timestamp"
        counts_schema = "readings bigint, bad_readings bigint"
        advisory_schema = (
            f"{period_schema}, city_name string, country string, {counts_schema}"
        )
        periods_table = Table(
            spark,
            f"{home}/periods",
            utc_day("period_start"),
            f"{period_schema}, {counts_schema}",
        )
        self._periods = MergeOnReadTable(periods_table, self._added_up)
        self._advisories = Table(
            spark, f"{home}/advisories", utc_day("period_start"), advisory_schema
        )

    def update(
        self, readings_df: DataFrame, cities_df: DataFrame, batch: Batch
    ) -> None:
        def merge_advisories(stored_df: DataFrame, periods_df: DataFrame) -> DataFrame:
            advisories_df = periods_df.filter(
                "bad_readings >= 2 and 2 * bad_readings > readings"
            ).join(cities_df, "city_id")
            return stored_df.join(periods_df, self.PERIOD, "left_anti").unionByName(
                advisories_df.select(*stored_df.columns)
            )

        hour_bucket = time_bucket("ts", HOUR)
        period_starts = F.array(
            *(
                F.timestamp_seconds((hour_bucket - hour_offset) * HOUR)
                for hour_offset in range(self.hours)
            )
        )
        windowed_df = readings_df.filter("aqi is not null").select(
            "city_id",
            F.explode(period_starts).alias("period_start"),
            F.lit(1).alias("readings"),
            (F.col("aqi") > self.limit).cast("int").alias("bad_readings"),
        )
        with cached(self._added_up(windowed_df)) as batch_counts_df:
            self._periods.add(batch_counts_df, batch)
            self._advisories.merge(
                self._periods.matching(batch_counts_df, self.PERIOD),
                merge_advisories,
                batch,
            )

    def _added_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.PERIOD).agg(
            *(F.sum(name).alias(name) for name in self.COUNTS)
        )

    def read(self) -> DataFrame:
        return self._advisories.read()


class UniqueReadings(ReadingView):
    """Keeps the first message per city and timestamp, however late duplicates arrive. Stored rows are never updated."""

    def __init__(self, spark: SparkSession, home: str, store: Store):
        super().__init__(home, store)
        schema = f"city_id bigint, ts timestamp, msg_offset bigint, {MEASURES_SCHEMA}"
        self._seen = MergeOnReadTable(
            Table(spark, f"{home}/readings", utc_day(), schema)
        )

    def update(
        self, readings_df: DataFrame, cities_df: DataFrame, batch: Batch
    ) -> None:
        with cached(
            first_per_key(readings_df, ["city_id", "ts"], ["msg_offset"], MEASURES)
        ) as deduplicated_df:
            stored_df = self._seen.matching(deduplicated_df, ["city_id", "ts"])
            self._seen.add(
                deduplicated_df.join(stored_df, ["city_id", "ts"], "left_anti"), batch
            )

    def read(self) -> DataFrame:
        return self._seen.read()
