"""Pollution exposure and limit exceedance reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.measures import (
    aqi_label,
    mean_exceeds,
    unpivot_measures,
    severity,
)
from hazeline.functions.time import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    time_bucket,
    seconds_between,
    utc_day,
)
from hazeline.operators.resample import hourly_means, aggregate_per_pollutant
from hazeline.operators.series import merge_runs
from hazeline.operators.skew import (
    BLOCK,
    deduplicate_readings_by_block,
    estimate_task_count,
)
from hazeline.schema import POLLUTANT_LIMITS


def compute_daily_peak_ozone(
    readings: DataFrame, window_hours: int = 8, min_hours: int = 6
) -> DataFrame:
    """Compute each city's daily maximum eight-hour ozone mean. A window belongs to the day of its last hour."""
    rolling_means = (
        hourly_means(readings, "o3")
        .repartition("city_id")
        .withColumn(
            "last_hour",
            F.explode(F.sequence("hour", F.col("hour") + (window_hours - 1))),
        )
        .groupBy("city_id", "last_hour")
        .agg(F.count("*").alias("hours"), F.avg("mean").alias("value"))
        .filter(F.col("hours") >= min_hours)
    )
    day = F.date_from_unix_date(F.floor(F.col("last_hour") / 24).cast("int"))
    return rolling_means.groupBy("city_id", day.alias("utc_day")).agg(
        F.count("*").cast("int").alias("valid_spans"), F.max("value").alias("max_8h_o3")
    )


def time_per_category(readings: DataFrame, hold_seconds: int = 2 * HOUR) -> DataFrame:
    """Compute the time spent in each AQI category per city and day.

    Each reading is carried forward to the next, for at most ``hold_seconds``, so frequent polling adds no weight.
    Blocks never span midnight, and only the last reading in a block depends on later blocks.
    """
    ts_micros = F.unix_micros("ts")
    max_hold_micros = hold_seconds * MICROS_PER_SECOND
    gap = F.lead(ts_micros).over(Window.partitionBy(*BLOCK).orderBy("ts")) - ts_micros
    blocks = (
        deduplicate_readings_by_block(readings, "aqi")
        .withColumn("gap", gap)
        .groupBy(*BLOCK, aqi_label().alias("aqi_label"))
        .agg(
            F.sum(F.least(F.zeroifnull("gap"), F.lit(max_hold_micros))).alias("inside"),
            F.min(ts_micros).alias("first"),
            F.max(ts_micros).alias("last"),
            F.bool_or(F.col("gap").isNull()).alias("closes"),
        )
    )
    later_blocks = (
        Window.partitionBy("city_id")
        .orderBy(F.desc("block"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    valid_until = F.coalesce(
        F.when(F.col("closes"), F.min("first").over(later_blocks)), "last"
    )
    first_day, last_day = (
        time_bucket(F.timestamp_micros(col_name), DAY) for col_name in ("last", "end")
    )
    day_start = F.col("day") * (DAY * MICROS_PER_SECOND)
    carryover_micros = F.least("end", day_start + DAY * MICROS_PER_SECOND) - F.greatest(
        "last", day_start
    )
    duration_micros = carryover_micros + F.when(
        F.col("day") == first_day, F.col("inside")
    ).otherwise(0)
    daily_total_seconds = F.sum("held_seconds").over(
        Window.partitionBy("city_id", "utc_day")
    )
    return (
        blocks.withColumn("end", F.least(valid_until, F.col("last") + max_hold_micros))
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .filter(duration_micros > 0)
        .groupBy(
            "city_id",
            utc_day(F.timestamp_micros(day_start)).alias("utc_day"),
            "aqi_label",
        )
        .agg((F.sum(duration_micros) / MICROS_PER_SECOND).alias("held_seconds"))
        .withColumn("day_share", F.col("held_seconds") / daily_total_seconds)
    )


def count_exceedance_days(
    readings: DataFrame, limits: Mapping[str, int] = POLLUTANT_LIMITS
) -> DataFrame:
    """Count the days whose mean exceeds the limit and find the longest streak, per city and pollutant."""
    series_keys = ["city_id", "pollutant"]
    daily_flags = aggregate_per_pollutant(
        readings.filter("city_id is not null"),
        ["city_id", time_bucket("ts", DAY).cast("int").alias("day")],
        lambda name, value: {"exceeded": mean_exceeds(value, limits[name])},
        limits,
    )
    # Gaps and islands: day minus row number is constant across consecutive days with the same flag.
    streak_id = F.col("day") - F.row_number().over(
        Window.partitionBy(*series_keys, "exceeded").orderBy("day")
    )
    streaks = (
        daily_flags.withColumn("streak", streak_id)
        .groupBy(*series_keys, "exceeded", "streak")
        .agg(F.count("*").cast("int").alias("days"), F.min("day").alias("first_day"))
    )
    exceedance_days = F.when(F.col("exceeded"), F.col("days")).otherwise(0)
    longest_streak = F.min(
        F.when(F.col("exceeded"), F.struct(-F.col("days"), "first_day"))
    )
    return streaks.groupBy(*series_keys).agg(
        F.sum("days").cast("int").alias("days_measured"),
        F.sum(exceedance_days).cast("int").alias("days_over"),
        F.max(exceedance_days).alias("longest_streak"),
        F.date_from_unix_date(longest_streak.first_day).alias("streak_start"),
    )


def episodes(
    readings: DataFrame,
    limits: Mapping[str, int] = POLLUTANT_LIMITS,
    gap_seconds: int = 2 * HOUR,
) -> DataFrame:
    """Find runs of readings above a limit. A run ends at a value within the limit or a gap over ``gap_seconds``."""
    values = unpivot_measures(
        limits, lambda name: {"value": F.col(name), "over": F.col(name) > limits[name]}
    )
    segments = (
        deduplicate_readings_by_block(readings, *limits)
        .select("city_id", "block", "ts", values)
        .filter("value >= 0")
        .withColumns({"started": F.col("ts"), "ended": F.col("ts")})
        .withColumns(
            {
                "readings": F.lit(1),
                "peak": F.struct((-F.col("value")).alias("negated"), "ts"),
            }
        )
    )
    runs = merge_runs(
        segments,
        ["city_id", "pollutant"],
        "block",
        continues=lambda previous: (
            (previous("over") == F.col("over"))
            & (seconds_between(previous("ended"), "started") <= gap_seconds)
        ),
        totals={
            "over": F.max("over"),
            "readings": F.sum("readings"),
            "peak": F.min("peak"),
        },
        keep=F.col("over"),
        eligible=F.col("over"),
        tasks=estimate_task_count(readings),
    )
    limit = F.create_map(*(F.lit(item) for pair in limits.items() for item in pair))[
        F.col("pollutant")
    ]
    peak_value = -F.col("peak.negated")
    return runs.withColumns(
        {
            "peak_value": peak_value,
            "peak_ts": F.col("peak.ts"),
            "worst_level": severity(F.col("pollutant"), peak_value, limit),
        }
    ).drop("over", "peak")
