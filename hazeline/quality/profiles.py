"""Profiling of stored readings for uniqueness, validity and completeness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.alerts.rules import explode_measured_values
from hazeline.functions.columns import array_literal
from hazeline.functions.measures import is_valid_aqi
from hazeline.functions.time import DAY, hour_bit, time_bucket, utc_day
from hazeline.schema import MEASURES


def find_duplicate_keys(readings: DataFrame) -> DataFrame:
    """Return duplicate ``(city_id, ts)`` keys. ``versions`` above 1 means the duplicates have conflicting values."""
    versions = (
        readings.filter("city_id is not null")
        .groupBy("city_id", "ts", *MEASURES)
        .agg(
            F.count("*").alias("copies"),
            F.min("record_id").alias("first"),
            F.max("record_id").alias("last"),
        )
    )
    return (
        versions.groupBy("city_id", "ts")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_record_id"),
            F.max("last").alias("last_record_id"),
        )
        .filter("copies > 1")
    )


def profile_daily_measures(readings: DataFrame) -> DataFrame:
    """Compute null, invalid and distinct value counts and the value range per UTC day and measure."""
    value = F.col("measured_value")
    count = F.col("count")
    is_invalid = F.when(F.col("measure") == "aqi", ~is_valid_aqi(value)).otherwise(
        value < 0
    )
    return (
        readings.select(utc_day().alias("utc_day"), explode_measured_values())
        .groupBy("utc_day", F.col("pollutant").alias("measure"), value)
        .count()
        .groupBy("utc_day", "measure")
        .agg(
            F.sum(count).alias("readings"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_values"),
            F.sum(F.when(is_invalid, count).otherwise(0)).alias("impossible_values"),
            F.count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def compute_coverage(
    readings: DataFrame, cities: DataFrame, min_complete_hours: int = 18
) -> DataFrame:
    """Compute each city's coverage for every day in the data, including days on which that city has no readings."""
    day = time_bucket("ts", DAY).cast("int").alias("day")
    calendar = array_literal(
        [row.day for row in readings.select(day).distinct().collect()], "int"
    )
    daily_stats = readings.groupBy("city_id", day).agg(
        F.count("*").alias("readings"),
        F.bit_count(F.bit_or(F.when(F.col("pm25") >= 0, hour_bit()))).alias(
            "hours_covered"
        ),
        F.max("ts").alias("newest"),
    )
    return (
        cities.select("city_id", F.explode(calendar).alias("day"))
        .join(daily_stats, ["city_id", "day"], "left")
        .fillna(0, ["readings", "hours_covered"])
        .select(
            "city_id",
            F.date_from_unix_date("day").alias("utc_day"),
            "readings",
            "hours_covered",
            (F.col("hours_covered") >= min_complete_hours).alias("complete"),
            F.max("newest")
            .over(Window.partitionBy("city_id").orderBy("day"))
            .alias("last_seen"),
        )
    )
