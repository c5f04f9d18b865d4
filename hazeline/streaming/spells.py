"""Live views based on sessionization, which groups a city's closely spaced events into sessions.

Each batch is first aggregated into partial sessions (``pieces``). Events within one session gap always belong to the
same session, so this leaves only a few per city and day. Only stored intervals near them are then replaced.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.measures import is_critical
from hazeline.functions.time import DAY, HOUR, MINUTE, time_bucket, seconds_between
from hazeline.sources.table import NULL_PARTITION, Batch
from hazeline.sources.workspace import cached
from hazeline.streaming.consumer import Consumer
from hazeline.streaming.state import IntervalTable


class AlertIncidents(Consumer):
    """Sessionizes each city's alerts into incidents. A late alert may extend an incident or merge two."""

    COLUMNS = ("city_id", "ts", "pollutant", "alert_level")
    SCHEMA = (
        "city_id bigint, started timestamp, ended timestamp, "
        "alerts bigint, critical_alerts bigint, measures array<string>"
    )

    def __init__(self, spark: SparkSession, home: str, gap_seconds: int = 90 * MINUTE):
        super().__init__(home)
        self.gap_seconds = gap_seconds
        self._incidents = IntervalTable(
            spark, f"{home}/incidents", self.SCHEMA, "started", "ended"
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        def is_within_session_gap(session: Column) -> Column:
            seconds_apart = F.greatest(
                seconds_between("ended", session.started),
                seconds_between(session.ended, "started"),
            )
            return seconds_apart <= self.gap_seconds

        aggregations = (
            F.count("*").alias("alerts"),
            F.count_if(is_critical()).alias("critical_alerts"),
            F.collect_set("pollutant").alias("measures"),
        )
        with cached(
            _sessionize_per_city(batch_df, self.gap_seconds, *aggregations)
        ) as sessions_df:
            candidates_df = self._incidents.around(
                _get_affected_days(sessions_df, self.gap_seconds)
            )
            with cached(
                candidates_df.join(sessions_df, "city_id")
                .filter(F.exists("pieces", is_within_session_gap))
                .drop("pieces")
            ) as affected_df:
                merged_df = self._fuse(
                    affected_df.unionByName(
                        sessions_df.select("city_id", F.inline("pieces"))
                    )
                )
                self._incidents.exchange(affected_df, merged_df, batch)

    def read(self) -> DataFrame:
        return (
            self._incidents.table.read()
            .withColumn("pollutants", F.size("measures"))
            .drop("measures")
        )

    def _fuse(self, intervals_df: DataFrame) -> DataFrame:
        city_window = Window.partitionBy("city_id").orderBy("started")
        previous_max_end = F.max("ended").over(
            city_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.when(
            seconds_between(previous_max_end, "started") <= self.gap_seconds, 0
        ).otherwise(1)
        return (
            intervals_df.withColumn("opens", is_new_session)
            .withColumn("spell", F.sum("opens").over(city_window))
            .groupBy("city_id", "spell")
            .agg(
                F.min("started").alias("started"),
                F.max("ended").alias("ended"),
                F.sum("alerts").alias("alerts"),
                F.sum("critical_alerts").alias("critical_alerts"),
                F.array_distinct(F.flatten(F.collect_set("measures"))).alias(
                    "measures"
                ),
            )
            .drop("spell")
        )


class ReportingGaps(Consumer):
    """Tracks gaps between each city's readings, including open gaps for cities that lag behind the others.

    Each city starts with one unbounded gap, from which its sessions of readings are subtracted. Gaps depend only on
    event time, so a late reading may shorten, split or remove one.
    """

    COLUMNS = ("city_id", "ts")
    SCHEMA = "city_id bigint, last_seen timestamp, resumed_at timestamp"

    def __init__(self, spark: SparkSession, home: str, gap_seconds: int = 2 * HOUR):
        super().__init__(home)
        self.gap_seconds = gap_seconds
        self._silences = IntervalTable(
            spark, f"{home}/silences", self.SCHEMA, "last_seen", "resumed_at"
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        def overlaps_gap(session: Column) -> Column:
            is_outside = (session.ended <= F.col("last_seen")) | (
                session.started >= F.col("resumed_at")
            )
            return ~is_outside.eqNullSafe(True)

        split_gaps = F.arrays_zip(
            F.concat(F.array("last_seen"), "pieces.ended").alias("last_seen"),
            F.concat("pieces.started", F.array("resumed_at")).alias("resumed_at"),
        )
        is_too_short = seconds_between("last_seen", "resumed_at") <= self.gap_seconds
        with cached(_sessionize_per_city(batch_df, self.gap_seconds)) as sessions_df:
            joined_df = sessions_df.join(
                self._silences.around(_get_affected_days(sessions_df, 0)),
                "city_id",
                "left",
            )
            with cached(
                joined_df.withColumn("pieces", F.filter("pieces", overlaps_gap)).filter(
                    "size(pieces) > 0"
                )
            ) as affected_df:
                remaining_gaps_df = affected_df.select(
                    "city_id", F.inline(split_gaps)
                ).filter(~is_too_short.eqNullSafe(True))
                self._silences.exchange(affected_df, remaining_gaps_df, batch)

    def read(self) -> DataFrame:
        latest_ts = (
            self._silences.table.read({NULL_PARTITION}).agg(F.max("last_seen")).scalar()
        )
        duration_seconds = seconds_between(
            "last_seen", F.coalesce("resumed_at", latest_ts)
        )
        gaps_df = self._silences.table.read().withColumn(
            "silent_seconds", duration_seconds
        )
        return gaps_df.filter(F.col("silent_seconds") > self.gap_seconds)


def _sessionize_per_city(
    events_df: DataFrame, gap_seconds: int, *aggregations: Column
) -> DataFrame:
    """Return each city's sorted partial sessions as ``pieces``. The array size is bounded by time range, not event count."""
    grouped_events = events_df.filter("city_id is not null").groupBy(
        "city_id", time_bucket("ts", gap_seconds)
    )
    sessions_df = grouped_events.agg(
        F.struct(
            F.min("ts").alias("started"), F.max("ts").alias("ended"), *aggregations
        ).alias("piece")
    )
    return sessions_df.groupBy("city_id").agg(
        F.sort_array(F.collect_list("piece")).alias("pieces")
    )


def _get_affected_days(sessions_df: DataFrame, margin_seconds: int) -> set[int]:
    """Return the epoch days within ``margin_seconds`` of any partial session."""
    first_day = F.floor((F.unix_seconds("started") - margin_seconds) / DAY)
    last_day = F.floor((F.unix_seconds("ended") + margin_seconds) / DAY)
    days_df = sessions_df.select(F.inline("pieces")).select(
        F.explode(F.sequence(first_day, last_day))
    )
    return {day for (day,) in days_df.distinct().collect()}
