"""Resample readings to regular time intervals.

Aggregating by hour or day first removes the skew caused by different polling rates, so downstream steps can
use ordinary windows partitioned by city.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import ColumnOrName, alias_columns
from hazeline.functions.measures import mean, rounded_mean, null_if_negative
from hazeline.functions.time import HOUR, time_bucket, utc_day
from hazeline.schema import POLLUTANTS


def filter_valid_readings(readings: DataFrame, pollutant: str) -> DataFrame:
    """Return the readings with a non-null ``city_id`` and a non-negative ``pollutant`` value."""
    return readings.filter(f"city_id is not null and {pollutant} >= 0")


def hourly_means(readings: DataFrame, pollutant: str) -> DataFrame:
    """Return the count of valid ``readings`` and their ``mean`` per city and ``hour`` since the epoch."""
    return (
        filter_valid_readings(readings, pollutant)
        .groupBy("city_id", time_bucket("ts", HOUR).alias("hour"))
        .agg(F.count("*").alias("readings"), mean(pollutant).alias("mean"))
    )


def compute_daily_means(readings: DataFrame, pollutant: str) -> DataFrame:
    """Compute ``level``, the exact mean rounded to two decimal places, per city and ``utc_day``."""
    by_day = filter_valid_readings(readings, pollutant).groupBy(
        "city_id", utc_day().alias("utc_day")
    )
    return by_day.agg(rounded_mean(pollutant).alias("level"))


def aggregate_per_pollutant(
    readings: DataFrame,
    keys: Iterable[ColumnOrName],
    build_aggs: Callable[[str, Column], Mapping[str, Column]],
    pollutants: Iterable[str] = POLLUTANTS,
) -> DataFrame:
    """Return the ``samples`` count and ``build_aggs(name, value)`` for each key and pollutant with valid values.

    All pollutants are aggregated in one pass, so only the aggregated rows are unpivoted, not the readings.
    """
    pollutant_structs = (
        F.struct(
            F.lit(name).alias("pollutant"),
            F.count(null_if_negative(name)).alias("samples"),
            *alias_columns(build_aggs(name, null_if_negative(name))),
        )
        for name in pollutants
    )
    aggregated = readings.groupBy(*keys).agg(
        F.array(*pollutant_structs).alias("_blocks")
    )
    return (
        aggregated.select("*", F.inline("_blocks"))
        .drop("_blocks")
        .filter("samples > 0")
    )
