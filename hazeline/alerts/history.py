"""Reconciliation and aggregations over the stored alert log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.alerts.rules import explode_measured_values
from hazeline.functions.columns import any_of
from hazeline.functions.measures import is_critical
from hazeline.functions.time import hour_bit, utc_day
from hazeline.schema import LIMITS

# 2^14 registers per sketch: at most 16 KB and a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def reconcile_alerts_with_readings(
    readings: DataFrame, alerts: DataFrame, limits: Mapping[str, float] = LIMITS
) -> DataFrame:
    """Return alerts whose count in the log differs from the count expected from the stored readings.

    Logged values that were rounded down to their limit cannot be verified and are excluded.
    """
    keys = ["city_id", "ts", "pollutant", "measured_value"]
    measured = readings.select(
        "city_id",
        "ts",
        explode_measured_values(tuple(limits)),
        F.lit(False).alias("logged"),
    )
    logged = alerts.select(*keys, F.lit(True).alias("logged"))
    exceeds_limit = any_of(
        (F.col("pollutant") == name) & (F.col("measured_value") > limit)
        for name, limit in limits.items()
    )
    return (
        measured.unionByName(logged)
        .filter(F.col("city_id").isNotNull() & exceeds_limit)
        .groupBy(*keys)
        .agg(
            F.count_if(~F.col("logged")).alias("expected"),
            F.count_if("logged").alias("stored"),
        )
        .filter(F.col("expected") != F.col("stored"))
        .withColumn(
            "finding",
            F.when(F.col("stored") < F.col("expected"), "missing").otherwise("surplus"),
        )
    )


def rank_daily_top_cities(
    alerts: DataFrame, cities: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` cities per country and day, ranked by critical hours and then by alert hours.

    Only distinct hours are counted, so polling more often does not inflate the totals.
    """
    daily_hours = alerts.groupBy(utc_day().alias("utc_day"), "city_id").agg(
        F.bit_count(F.bit_or(F.when(is_critical(), hour_bit()).otherwise(0))).alias(
            "critical_hours"
        ),
        F.bit_count(F.bit_or(hour_bit())).alias("alert_hours"),
    )
    rank_window = Window.partitionBy("utc_day", "country").orderBy(
        F.desc("critical_hours"), F.desc("alert_hours"), "city_id"
    )
    return (
        daily_hours.join(cities, "city_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "utc_day",
            "city_id",
            "country",
            "place",
            "city_name",
            "critical_hours",
            "alert_hours",
        )
    )


def build_daily_sketches(alerts: DataFrame) -> DataFrame:
    """Compute the alert count and a HyperLogLog sketch of the alerting cities per day and pollutant."""
    return (
        alerts.dropna(subset=["city_id", "pollutant"])
        .groupBy(utc_day().alias("utc_day"), "pollutant")
        .agg(
            F.count("*").alias("alerts"),
            F.hll_sketch_agg("city_id", SKETCH_PRECISION).alias("cities"),
        )
    )


def estimate_alerting_cities(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct alerting cities per day and over the trailing ``window_days``, using only the sketches."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("utc_day", "age").alias("utc_day"), "pollutant")
        .agg(
            F.max(F.when(is_current_day, F.col("alerts"))).alias("alerts"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("cities"))).alias(
                "cities_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("cities_week"),
        )
        .filter("alerts is not null")
    )
