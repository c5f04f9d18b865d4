"""Stuck-value detection, spike detection and gap filling for each city's feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.time import HOUR, utc_day
from hazeline.operators.histogram import middle_value, with_cumulative_counts
from hazeline.operators.resample import hourly_means, filter_valid_readings
from hazeline.operators.series import merge_runs
from hazeline.operators.skew import deduplicate_readings_by_block, estimate_task_count
from hazeline.schema import POLLUTANTS


def stuck_runs(readings: DataFrame, min_readings: int = 4) -> DataFrame:
    """Find runs in which a city reports the same six pollutant values at successive timestamps."""
    segments = deduplicate_readings_by_block(readings, *POLLUTANTS).select(
        "city_id",
        F.col("ts").alias("started"),
        F.col("ts").alias("ended"),
        "block",
        F.lit(1).alias("readings"),
        *POLLUTANTS,
    )
    runs = merge_runs(
        segments,
        ["city_id"],
        "block",
        continues=lambda previous: F.array(*map(previous, POLLUTANTS))
        == F.array(*POLLUTANTS),
        totals={
            "readings": F.sum("readings"),
            **{name: F.max(name) for name in POLLUTANTS},
        },
        keep=(F.col("readings") >= min_readings) & F.coalesce(*POLLUTANTS).isNotNull(),
        tasks=estimate_task_count(readings),
    )
    return runs.select("city_id", "started", "ended", "readings", "pm25")


def detect_spikes(
    readings: DataFrame,
    pollutant: str = "pm25",
    mad_threshold: int = 6,
    min_readings: int = 12,
) -> DataFrame:
    """Return readings more than ``mad_threshold`` median absolute deviations (MAD) from their city's daily median.

    The median and MAD are exact decimals, so rounding never flags a reading exactly at the threshold.
    """
    group_cols = ["city_id", "utc_day"]
    valid_readings = filter_valid_readings(readings, pollutant).select(
        "record_id", "city_id", "ts", pollutant, utc_day().alias("utc_day")
    )

    def with_median(counts: DataFrame, value_col: str, output_col: str) -> DataFrame:
        median = (
            F.avg(middle_value(value_col))
            .over(Window.partitionBy(*group_cols))
            .cast("decimal(10,4)")
        )
        return with_cumulative_counts(counts, group_cols, value_col).withColumn(
            output_col, median
        )

    median = F.col("day_median")
    mad = F.col("day_mad")
    histogram = with_median(
        valid_readings.groupBy(*group_cols, pollutant).count(), pollutant, "day_median"
    )
    histogram = with_median(
        histogram.withColumn("deviation", F.abs(F.col(pollutant) - median)),
        "deviation",
        "day_mad",
    )
    outliers = histogram.filter(
        (F.col("total") >= min_readings)
        & (mad > 0)
        & (F.col("deviation") > mad * mad_threshold)
    )
    return valid_readings.join(outliers, [*group_cols, pollutant]).select(
        "record_id",
        "city_id",
        "ts",
        pollutant,
        median.cast("double"),
        mad.cast("double"),
        ((F.col(pollutant) - median).cast("double") / mad.cast("double")).alias(
            "score"
        ),
    )


def interpolate_hourly_gaps(
    readings: DataFrame, pollutant: str = "pm25", max_gap_hours: int = 6
) -> DataFrame:
    """Return hourly means per city, linearly interpolating gaps of up to ``max_gap_hours``."""
    city_window = Window.partitionBy("city_id").orderBy("hour")
    span, step = F.col("span"), F.col("step")
    return (
        hourly_means(readings, pollutant)
        .withColumns(
            {
                "span": F.lead("hour").over(city_window) - F.col("hour"),
                "next": F.lead("mean").over(city_window),
            }
        )
        .withColumn(
            "step",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(span <= max_gap_hours + 1, span - 1).otherwise(0)
                )
            ),
        )
        .select(
            "city_id",
            F.timestamp_seconds((F.col("hour") + step) * HOUR).alias("hour_start"),
            F.when(step == 0, F.col("readings")).otherwise(0).alias("readings"),
            (
                F.col("mean")
                + F.zeroifnull((F.col("next") - F.col("mean")) * step / span)
            ).alias(pollutant),
            (step > 0).alias("filled"),
        )
    )
