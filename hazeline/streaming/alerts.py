"""Live views of the alert stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.measures import is_critical
from hazeline.functions.time import utc_day
from hazeline.operators.joins import filter_by_keys, lookup_join
from hazeline.operators.latest import last_per_key
from hazeline.schema import MEASURES, MEASURES_SCHEMA, READINGS, ddl
from hazeline.sources.table import Batch, Table
from hazeline.sources.workspace import cached
from hazeline.streaming.consumer import Consumer
from hazeline.streaming.state import MergeOnReadTable


class AlertContext(Consumer):
    """Enriches critical alerts with the full reading for the same city and timestamp, regardless of arrival order.

    A stream-stream join would need a watermark to bound the delay, so readings are stored in a table partitioned by day.
    """

    MOMENT = ("city_id", "ts")
    ALERT = ("alert_id", "city_id", "ts", "pollutant")
    SCHEMA = f"alert_id bigint, city_id bigint, ts timestamp, pollutant string, record_id bigint, {MEASURES_SCHEMA}"

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(home)
        readings_table = Table(
            spark, f"{home}/readings", utc_day(), ddl(READINGS.fields)
        )
        matches_table = Table(spark, f"{home}/matches", utc_day(), self.SCHEMA)
        self._readings = MergeOnReadTable(readings_table, self._current)
        self._matches = MergeOnReadTable(
            matches_table,
            lambda df: last_per_key(df, self.ALERT, ["record_id"], MEASURES),
        )

    @classmethod
    def combine(cls, alerts_df: DataFrame, readings_df: DataFrame) -> DataFrame:
        """Union critical alerts and readings into one input stream so that a single checkpoint covers both."""
        critical_df = alerts_df.filter(is_critical()).select(*cls.ALERT)
        combined_df = critical_df.unionByName(
            readings_df.select(*READINGS.columns), allowMissingColumns=True
        )
        return combined_df.filter("city_id is not null")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        new_readings_df = batch_df.filter("record_id is not null").select(
            *READINGS.columns
        )
        new_alerts_df = batch_df.filter("alert_id is not null").select(*self.ALERT)
        with cached(new_alerts_df):
            # Few readings ever match an alert, so store every version and deduplicate only on a match.
            days, late_readings_df = self._readings.add_and_read(
                new_readings_df, batch, self._matches.table.partitions()
            )
            # Join stored alerts only to new readings from the same days. Only new alerts need historical readings.
            stored_alerts_df = self._matches.table.read(days).select(*self.ALERT)
            revisions_df = self._current(
                filter_by_keys(late_readings_df, stored_alerts_df, self.MOMENT)
            )
            updated_matches_df = lookup_join(
                stored_alerts_df.distinct(),
                revisions_df,
                self.MOMENT,
                "alert_id",
                salts=1,
            )
            matching_readings_df = self._readings.matching(new_alerts_df, self.MOMENT)
            new_matches_df = lookup_join(
                new_alerts_df,
                matching_readings_df,
                self.MOMENT,
                "alert_id",
                "left",
                salts=1,
            )
            self._matches.add(new_matches_df.unionByName(updated_matches_df), batch)

    def _current(self, readings_df: DataFrame) -> DataFrame:
        return last_per_key(readings_df, self.MOMENT, ["record_id"], MEASURES)

    def read(self) -> DataFrame:
        return self._matches.read()


class TopAlertSources(Consumer):
    """Tracks the most frequent (city, pollutant) pairs in the alert stream using a fixed number of ``counters``.

    Uses the mergeable Misra-Gries heavy hitters summary (Agarwal et al., "Mergeable Summaries", 2012).
    Counts are never overestimated, and are underestimated by at most ``total_alerts / (counters + 1)``.
    """

    SOURCE = ["city_id", "pollutant"]
    STATE = "total_alerts bigint, counters array<struct<alerts bigint, city_id bigint, pollutant string>>"

    def __init__(self, spark: SparkSession, home: str, counters: int = 2000):
        super().__init__(home)
        self.counters = counters
        self.state = Table(spark, f"{home}/counters", schema=self.STATE)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        new_alerts_df = batch_df.dropna(subset=self.SOURCE).select(
            F.lit(1).alias("alerts"), *self.SOURCE
        )

        def merge_counters(state_df: DataFrame) -> DataFrame:
            total_df = (
                state_df.select("total_alerts")
                .union(new_alerts_df.select("alerts"))
                .agg(F.sum("total_alerts"))
            )
            top_sources_df = (
                state_df.select(F.inline("counters"))
                .unionByName(new_alerts_df)
                .groupBy(*self.SOURCE)
                .agg(F.sum("alerts").alias("alerts"))
                .orderBy(F.desc("alerts"))
                .limit(self.counters + 1)
            )
            decrement = F.when(F.count("*") > self.counters, F.min("alerts")).otherwise(
                0
            )
            summary_df = top_sources_df.agg(
                F.collect_list(F.struct("alerts", *self.SOURCE)).alias("all"),
                decrement.alias("cut"),
            )
            decremented_counters = F.transform(
                "all",
                lambda counter: counter.withField(
                    "alerts", counter.alerts - F.col("cut")
                ),
            )
            return summary_df.select(
                F.zeroifnull(total_df.scalar()).alias("total_alerts"),
                F.filter(
                    decremented_counters, lambda counter: counter.alerts > 0
                ).alias("counters"),
            )

        self.state.update(merge_counters, batch=batch)

    def read(self, share: float = 0.005) -> DataFrame:
        """Return every source with at least ``share`` of all alerts. May include false positives within the error bound."""
        counters_df = self.state.read().select("total_alerts", F.inline("counters"))
        return counters_df.filter(
            F.col("alerts") >= F.col("total_alerts") * (share - 1 / self.counters)
        ).select(
            *self.SOURCE, F.col("alerts").alias("estimated_alerts"), "total_alerts"
        )
