"""City rankings and comparisons. Ranks are derived from a histogram of means, so no task has to sort all cities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.measures import rounded_mean
from hazeline.functions.time import week_start
from hazeline.operators.histogram import with_cumulative_counts
from hazeline.operators.joins import lookup_join
from hazeline.operators.resample import filter_valid_readings
from hazeline.schema import CONCENTRATION_TYPE


def rank_cities_weekly(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Rank cities by weekly mean PM2.5, highest first, with the previous week's rank and the change in mean."""
    weekly_means = (
        filter_valid_readings(readings, "pm25")
        .groupBy(week_start().alias("week_start"), "city_id")
        .agg(rounded_mean("pm25").alias("pm25_mean"))
        .join(cities.select("city_id", "city_name"), "city_id")
    )
    rank_keys = ["week_start", "pm25_mean"]
    counts = with_cumulative_counts(
        weekly_means.groupBy(*rank_keys).count(), ["week_start"], "pm25_mean"
    )
    ranks = counts.select(
        *rank_keys,
        (F.col("total") - F.col("below") - F.col("count") + 1).alias("place")
    )

    city_window = Window.partitionBy("city_id").orderBy("week_start")
    is_consecutive_week = F.lag("week_start").over(city_window) == F.date_sub(
        "week_start", 7
    )
    mean_change = F.col("pm25_mean") - F.lag("pm25_mean").over(city_window)
    return lookup_join(weekly_means, ranks, rank_keys, "city_id", "left").select(
        "week_start",
        "city_id",
        "city_name",
        "pm25_mean",
        "place",
        F.when(is_consecutive_week, F.lag("place").over(city_window)).alias(
            "previous_place"
        ),
        F.when(is_consecutive_week, mean_change.cast(CONCENTRATION_TYPE)).alias(
            "mean_change"
        ),
    )


def compute_disparity(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the Gini coefficient of city PM2.5 means per country, with the least and most polluted cities.

    In the sum of pairwise differences, each mean is added once per city below it and subtracted once per city
    above it, so the coefficient can be computed from ranks without a self-join.
    """
    city_means = (
        filter_valid_readings(readings, "pm25")
        .groupBy("city_id")
        .agg(rounded_mean("pm25").alias("level"))
    )
    counts = (
        city_means.join(cities, "city_id")
        .groupBy("country", "level")
        .agg(F.count("*").alias("count"), F.min("city_id").alias("city_id"))
    )
    weighted_level = F.col("level").cast("double") * F.col("count")
    count_above = F.col("total") - F.col("below") - F.col("count")
    return (
        with_cumulative_counts(counts, ["country"], "level")
        .groupBy("country")
        .agg(
            F.sum("count").alias("cities"),
            (F.sum(weighted_level) / F.sum("count")).alias("mean_level"),
            F.try_divide(
                F.sum(weighted_level * (F.col("below") - count_above)),
                F.sum(weighted_level) * F.sum("count"),
            ).alias("gini"),
            F.min_by("city_id", "level").alias("best_city_id"),
            F.min("level").alias("best_level"),
            F.max_by("city_id", "level").alias("worst_city_id"),
            F.max("level").alias("worst_level"),
        )
    )
