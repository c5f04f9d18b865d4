"""Moving averages for each reading. Cost is linear in the row count, and work is partitioned by city and time block."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions.columns import alias_columns
from hazeline.functions.measures import from_hundredths, to_hundredths
from hazeline.functions.time import DAY, HOUR, MICROS_PER_SECOND, time_bucket
from hazeline.operators.resample import filter_valid_readings
from hazeline.operators.skew import (
    TimeBlocks,
    deduplicate_readings_by_block,
    split_skewed_keys,
)
from hazeline.schema import POLLUTANT_LIMITS

HALF_LIVES_PER_PERIOD = 8

# Older readings have decayed by a factor of at least 2^96, far beyond double precision.
_LOOKBACK_PERIODS = 12

_AGGREGATES = {"samples": F.sum, "total": F.sum, "peak": F.max}


def trailing_day(readings: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """Return the city's rolling 24-hour count, mean and max at each reading, and flag means above the limit.

    The window covers today up to the current time of day, plus yesterday after that time. Replicating each row
    to the next day turns both parts into cumulative aggregates. A sliding window would instead rescan its
    entire frame for every row.

    Cities whose daily readings fit in one task are processed without pre-aggregation, in a single shuffle.
    """
    hundredths = to_hundredths(pollutant)
    df = filter_valid_readings(readings, pollutant).select(
        "record_id", "city_id", "ts", hundredths.alias("total")
    )
    df = df.withColumns({"samples": F.lit(1), "peak": F.col("total")})
    non_skewed, skewed = split_skewed_keys(
        df, ["city_id"], "record_id", time_bucket("ts", DAY)
    )
    rolling = _aggregate_rolling(
        _replicate_to_next_day(non_skewed), ["city_id", "day"], "ts", until=0
    )
    if skewed is not None:
        rolling = rolling.unionByName(
            _aggregate_rolling_by_block(skewed), allowMissingColumns=True
        )
    return rolling.select(
        "record_id",
        "city_id",
        "ts",
        "samples",
        (F.col("total") / F.col("samples") / 100).alias("mean_24h"),
        from_hundredths("peak").alias("max_24h"),
        (F.col("total") > F.col("samples") * (100 * POLLUTANT_LIMITS[pollutant])).alias(
            "over_limit"
        ),
    )


def fading_mean(
    readings: DataFrame, pollutant: str = "pm25", half_life_seconds: int = 3 * HOUR
) -> DataFrame:
    """Compute an exponentially weighted moving average per city, decaying by elapsed time rather than row count.

    The recurrence unrolls to a sum: each reading is weighted by the fraction that decayed since the previous one,
    and then decays in turn. Rescaled to the start of a period short enough to avoid overflow, this becomes a
    cumulative sum, and each block starts from the decayed sums of the preceding blocks.
    """
    valid_readings = filter_valid_readings(readings, pollutant)
    period_seconds = half_life_seconds * HALF_LIVES_PER_PERIOD
    block_keys = ["city_id", "block", "period"]
    block_window = Window.partitionBy(*block_keys).orderBy("ts")
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    scale = F.pow(
        2.0,
        F.pmod(F.unix_micros("ts"), period_seconds * MICROS_PER_SECOND)
        / (half_life_seconds * MICROS_PER_SECOND),
    )
    points = (
        deduplicate_readings_by_block(
            valid_readings, pollutant, period=time_bucket("ts", period_seconds)
        )
        .withColumns({"value": F.col(pollutant).cast("double"), "scale": scale})
        .withColumn(
            "gain",
            F.col("value")
            * (F.col("scale") - F.lag("scale", 1, 0.0).over(block_window)),
        )
        .withColumns(
            {
                "gains": F.sum("gain").over(cumulative_window),
                "first": F.first("value").over(cumulative_window),
                "low": F.min("value").over(cumulative_window),
                "high": F.max("value").over(cumulative_window),
                "closes": F.lead("ts").over(block_window).isNull(),
            }
        )
    )
    smoothed = (F.col("gains") + F.col("carried")) / F.col("scale")
    # Clamp the mean so that rounding error cannot push it outside the range of its inputs.
    clamped = F.least(
        F.greatest(smoothed, F.least("low", "low_before")),
        F.greatest("high", "high_before"),
    )
    carryover = _compute_block_carryover(points.filter("closes"))
    return points.join(carryover, block_keys, "left").select(
        "city_id", "ts", pollutant, clamped.alias("smoothed")
    )


def _replicate_to_next_day(df: DataFrame) -> DataFrame:
    """Emit each row twice: on its own ``day`` with ``age`` 0, and 24 hours later with ``age`` 1."""
    return (
        df.withColumn("age", F.explode(F.lit([0, 1])))
        .withColumn(
            "ts",
            F.timestamp_micros(
                F.unix_micros("ts") + F.col("age") * (DAY * MICROS_PER_SECOND)
            ),
        )
        .withColumn("day", time_bucket("ts", DAY))
    )


def _aggregate_rolling_by_block(df: DataFrame) -> DataFrame:
    """Compute rolling 24-hour aggregates for skewed cities, once per timestamp and partitioned by time block."""
    agg_exprs = alias_columns(
        {name: agg_fn(name) for name, agg_fn in _AGGREGATES.items()}
    )
    timeline = TimeBlocks(_replicate_to_next_day(df)).add_to(
        _replicate_to_next_day(df.groupBy("city_id", "ts").agg(*agg_exprs))
    )
    block_keys = ["city_id", "day", "block"]
    # The contribution of the other blocks is added to each block as one extra row that sorts before all timestamps.
    other_blocks = _aggregate_rolling(
        timeline.groupBy(*block_keys, "age").agg(*agg_exprs),
        ["city_id", "day"],
        "block",
        until=-1,
    )
    rolling = _aggregate_rolling(
        timeline.unionByName(other_blocks, allowMissingColumns=True),
        block_keys,
        "ts",
        until=0,
    )
    # Both sides of this join are shuffled, so AQE can split a skewed timestamp with many duplicates.
    return df.drop(*_AGGREGATES).join(rolling, ["city_id", "ts"])


def _aggregate_rolling(
    df: DataFrame, keys: list[str], time_column: str, until: int
) -> DataFrame:
    """Return today's rows with aggregates over today up to ``time_column`` + ``until``, and yesterday after it."""
    window = Window.partitionBy(*keys)
    today_window = window.orderBy(time_column).rangeBetween(
        Window.unboundedPreceding, until
    )
    yesterday_window = window.orderBy(F.desc(time_column), "age").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def aggregate_day(name: str, age: int, frame: WindowSpec) -> Column:
        return F.zeroifnull(
            _AGGREGATES[name](F.when(F.col("age") == age, F.col(name))).over(frame)
        )

    partials = {
        name: (
            aggregate_day(name, 0, today_window),
            aggregate_day(name, 1, yesterday_window),
        )
        for name in _AGGREGATES
    }
    combined = {
        name: F.greatest(a, b) if name == "peak" else a + b
        for name, (a, b) in partials.items()
    }
    return df.withColumns(combined).filter("age = 0")


def _compute_block_carryover(block_end_rows: DataFrame) -> DataFrame:
    """Compute the offset to add to each block's cumulative sum, which gave its first reading full weight."""
    city_window = Window.partitionBy("city_id")
    by_block = city_window.orderBy("period", "block")
    preceding_window = by_block.rowsBetween(Window.unboundedPreceding, -1)
    decay = 0.5**HALF_LIVES_PER_PERIOD

    previous_scale = F.lag("scale").over(by_block) * F.pow(
        decay, F.col("period") - F.lag("period").over(by_block)
    )
    carryover = F.zeroifnull(
        F.sum("net").over(preceding_window.partitionBy("city_id", "period"))
    ) - F.col("overweight")
    for lag in range(1, _LOOKBACK_PERIODS + 1):
        carryover += (
            F.zeroifnull(
                F.sum("net").over(
                    city_window.orderBy("period").rangeBetween(-lag, -lag)
                )
            )
            * decay**lag
        )
    return (
        block_end_rows.withColumn(
            "overweight", F.col("first") * F.zeroifnull(previous_scale)
        )
        .withColumn("net", F.col("gains") - F.col("overweight"))
        .select(
            "city_id",
            "period",
            "block",
            carryover.alias("carried"),
            F.min("low").over(preceding_window).alias("low_before"),
            F.max("high").over(preceding_window).alias("high_before"),
        )
    )
