"""One function per dashboard panel. Panels show only rows whose city is in the dimension."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import alias_columns
from hazeline.functions.measures import (
    aqi_color,
    aqi_label,
    is_critical,
    unpivot_measures,
)
from hazeline.functions.time import HOUR, clock, period_start
from hazeline.operators.joins import fits_broadcast, with_city
from hazeline.operators.latest import latest_per_city
from hazeline.operators.ranking import with_row_number, with_row_number_by_time
from hazeline.schema import MEASURE_TYPE, CONCENTRATION_TYPE, LIMITS, POLLUTANTS
from hazeline.sources.workspace import materialize

CARD_MEASURES = ("aqi", "pm25", "pm10", "no2")
COMPARISON_MEASURES = ("pm25", "aqi")
_CANDIDATE_FACTOR = 20


def cards(
    readings: DataFrame,
    cities: DataFrame,
    measures: tuple[str, ...] = CARD_MEASURES,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each city's latest reading with its AQI label, AQI colour and UTC time of day.

    ``measures`` must include ``aqi``. ``totals`` adds columns aggregated over all of a city's readings.
    """
    return (
        latest_per_city(readings, *measures, totals=totals)
        .join(cities, "city_id")
        .select("city_id", "city_name", "ts", *measures, *(totals or ()))
        .withColumns(
            {"aqi_label": aqi_label(), "aqi_color": aqi_color(), "clock": clock("ts")}
        )
    )


def comparison(
    latest_readings: DataFrame, metrics: tuple[str, ...] = COMPARISON_MEASURES
) -> DataFrame:
    """Rank cities by each metric, descending with nulls last, and include the metric's alert threshold."""
    metric_values = unpivot_measures(
        metrics,
        lambda name: {
            "metric_value": F.col(name).cast(MEASURE_TYPE),
            "threshold": F.lit(LIMITS.get(name)).cast(CONCENTRATION_TYPE),
        },
        "metric",
    )
    unpivoted = latest_readings.select("city_id", "city_name", "ts", metric_values)
    ranked = with_row_number(
        unpivoted,
        [F.desc_nulls_last("metric_value"), "city_id"],
        "place",
        within=["metric"],
    )
    return ranked.select(
        "metric", "city_id", "city_name", "metric_value", "threshold", "place", "ts"
    )


def trend(readings: DataFrame, cities: DataFrame, metric: str = "pm25") -> DataFrame:
    """Return the full history of ``metric`` with its alert threshold, numbered chronologically by ``seq``."""
    points = with_city(
        readings.select("record_id", "city_id", "ts", metric), cities, "record_id"
    )
    return (
        with_row_number_by_time(points, "record_id", "seq")
        .transform(with_city, cities, "record_id", "city_name")
        .select("record_id", "seq", "city_id", "city_name", "ts", metric)
        .withColumn("threshold", F.lit(LIMITS.get(metric)).cast(CONCENTRATION_TYPE))
    )


def downsample_trend(
    readings: DataFrame,
    cities: DataFrame,
    metric: str = "pm25",
    bucket_seconds: int = 6 * HOUR,
) -> DataFrame:
    """Downsample to the first, last, minimum and maximum point per city and time bucket (M4), preserving extremes."""
    point = F.struct("ts", "record_id", metric)
    aggregates = {
        "is_first": F.min(point),
        "is_last": F.max(point),
        "is_low": F.min_by(point, F.struct(metric, "ts", "record_id")),
        "is_high": F.min_by(point, F.struct(-F.col(metric), "ts", "record_id")),
    }
    return (
        readings.dropna(subset=["city_id", metric])
        .groupBy("city_id", period_start("ts", bucket_seconds).alias("bucket_start"))
        .agg(*alias_columns(aggregates))
        .join(cities, "city_id")
        .withColumn("point", F.explode(F.array_distinct(F.array(*aggregates))))
        .withColumns({name: F.col(name) == F.col("point") for name in aggregates})
        .select(
            "point.record_id",
            "city_id",
            "city_name",
            "bucket_start",
            "point.ts",
            f"point.{metric}",
            *aggregates,
        )
    )


def get_latest_alerts(
    alerts: DataFrame, cities: DataFrame, count: int = 20
) -> DataFrame:
    """Return the latest ``count`` alerts across all cities. Alerts do not expire."""
    detail_columns = ("pollutant", "measured_value", "threshold", "alert_level", "ts")
    return _newest(alerts, cities, "alert_id", count).select(
        "alert_id", "place", "city_name", *detail_columns, "city_id"
    )


def get_latest_readings(
    readings: DataFrame, cities: DataFrame, count: int = 50
) -> DataFrame:
    """Return the latest ``count`` readings across all cities, with all measures."""
    latest = _newest(readings, cities, "record_id", count)
    return latest.select(
        "record_id", "place", "city_name", "ts", "aqi", *POLLUTANTS, "city_id"
    )


def build_alert_banner(displayed_alerts: DataFrame) -> DataFrame:
    """Summarise the alert panel with its total and critical alert counts and an all-clear flag."""
    return displayed_alerts.agg(
        F.count("*").alias("shown"),
        F.count_if(is_critical()).alias("critical"),
        (F.count("*") == 0).alias("all_clear"),
    )


def _newest(
    facts: DataFrame, cities: DataFrame, id_column: str, count: int
) -> DataFrame:
    """Return the latest ``count`` facts for known cities, with their rank in ``place``.

    When the dimension is too large to broadcast, a limited set of the latest facts is joined first. The full
    table is shuffled only if too few of those candidates match a known city.
    """
    order_by = (F.desc("ts"), F.desc(id_column))
    facts = facts.filter("city_id is not null")
    matched = with_city(facts, cities, id_column, "city_name")
    if not fits_broadcast(cities.select("city_id", "city_name")):
        latest_facts = facts.orderBy(*order_by).limit(count * _CANDIDATE_FACTOR)
        latest_with_city = cities.select("city_id", "city_name").join(
            F.broadcast(latest_facts), "city_id"
        )
        if (candidates := materialize(latest_with_city)).count() >= count:
            matched = candidates
    entries = F.collect_list(F.struct("ts", id_column, F.struct("*").alias("row")))
    sorted_rows = (
        matched.orderBy(*order_by)
        .limit(count)
        .agg(F.sort_array(entries, asc=False).row.alias("rows"))
    )
    return sorted_rows.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias("place"), "col.*"
    )
