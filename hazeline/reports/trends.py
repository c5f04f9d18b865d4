"""Long-term trends and level shifts per city, fitted to daily means."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.measures import to_hundredths, mean, varies
from hazeline.functions.time import DAY, time_bucket
from hazeline.operators.resample import compute_daily_means, aggregate_per_pollutant


def fit_linear_trends(readings: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit a least-squares line to the daily means per city and pollutant, and report the slope's standard error."""
    daily_means = aggregate_per_pollutant(
        readings.filter("city_id is not null"),
        ["city_id", time_bucket("ts", DAY).alias("day")],
        lambda _, value: {"mean": mean(value)},
    )
    moments = daily_means.groupBy("city_id", "pollutant").agg(
        F.count("*").cast("int").alias("days_measured"),
        (F.avg("day") - F.min("day")).alias("centre"),
        F.avg("mean").alias("level"),
        F.var_pop("day").alias("day_variance"),
        F.when(varies("mean"), F.var_pop("mean")).otherwise(0.0).alias("variance"),
        F.when(varies("mean"), F.covar_pop("day", "mean"))
        .otherwise(0.0)
        .alias("covariance"),
    )
    slope = F.col("covariance") / F.col("day_variance")
    explained_variance = F.least(slope * F.col("covariance"), F.col("variance"))
    slope_variance = (
        (F.col("variance") - explained_variance)
        / F.col("day_variance")
        / (F.col("days_measured") - 2)
    )
    return moments.filter(F.col("days_measured") >= min_days).select(
        "city_id",
        "pollutant",
        "days_measured",
        slope.alias("slope_per_day"),
        (F.col("level") - slope * F.col("centre")).alias("start_level"),
        F.sqrt(slope_variance).alias("slope_error"),
        F.try_divide(explained_variance, "variance").alias("r_squared"),
    )


def detect_level_shifts(
    readings: DataFrame,
    pollutant: str = "pm25",
    min_days: int = 10,
    min_segment_days: int = 3,
) -> DataFrame:
    """Find the change point that best splits each city's daily means into two segments.

    Minimizing squared error is equivalent to maximizing explained variance, which cumulative sums give for all
    splits at once. Sums use integer hundredths, so equally good splits tie exactly and the earliest is chosen.
    """
    by_day = Window.partitionBy("city_id").orderBy("utc_day")
    preceding_window = by_day.rowsBetween(Window.unboundedPreceding, -1)
    full_window = by_day.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    level = to_hundredths("level")
    splits = compute_daily_means(readings, pollutant).select(
        "city_id",
        F.col("utc_day").alias("shift_day"),
        F.count("*").over(preceding_window).alias("days_before"),
        F.sum(level).over(preceding_window).alias("sum_before"),
        F.count("*").over(full_window).alias("days"),
        F.sum(level).over(full_window).alias("sum"),
        F.var_pop(level).over(full_window).alias("variance"),
    )
    days = F.col("days")
    days_before = F.col("days_before")
    days_after = F.col("days") - F.col("days_before")
    contrast = (F.col("sum_before") * days - F.col("sum") * days_before).cast("double")
    gain = contrast * contrast / (days_before * days_after)
    result = F.struct(
        days.cast("int").alias("days_measured"),
        "shift_day",
        (F.col("sum_before") / days_before / 100).alias("mean_before"),
        ((F.col("sum") - F.col("sum_before")) / days_after / 100).alias("mean_after"),
        F.try_divide(gain, F.col("variance") * days * days).alias("explained"),
    )
    return (
        splits.filter(
            (days >= min_days) & (F.least(days_before, days_after) >= min_segment_days)
        )
        .groupBy("city_id")
        .agg(F.min_by(result, F.struct(-gain, "shift_day")).alias("best"))
        .select("city_id", "best.*")
    )
