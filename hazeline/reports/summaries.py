"""Descriptive statistics per city and country. Null values and negative fault codes are ignored throughout."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.measures import (
    from_hundredths,
    to_hundredths,
    mean,
    is_valid_aqi,
    pearson,
    unpivot_measures,
    null_if_negative,
)
from hazeline.functions.time import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    time_bucket,
    utc_day,
    week_start,
)
from hazeline.operators.histogram import percentile, with_cumulative_counts
from hazeline.operators.joins import with_city
from hazeline.operators.latest import last_per_key
from hazeline.operators.resample import aggregate_per_pollutant
from hazeline.operators.skew import split_skewed_keys
from hazeline.operators.summary import Summary
from hazeline.schema import POLLUTANTS, Field

HOURS_PER_WEEK = 7 * 24

# The Unix epoch fell on a Thursday, this many hours into a week that starts on Monday.
_EPOCH_HOUR_OF_WEEK = 3 * 24


def compute_daily_statistics(readings: DataFrame) -> DataFrame:
    """Compute count, mean, min, max, standard deviation and peak timestamp per city, UTC day and pollutant."""
    day_micros = DAY * MICROS_PER_SECOND
    micros_to_day_end = day_micros - 1 - F.pmod(F.unix_micros("ts"), day_micros)
    day_end_micros = (F.unix_date("utc_day") + 1) * day_micros - 1

    def build_aggregates(_: str, value: Column) -> dict[str, Column]:
        # Pack the value and time of day into one bigint (they barely fit) to keep this a hash aggregation.
        packed_peak = F.max(to_hundredths(value) * day_micros + micros_to_day_end)
        return {
            "mean_value": mean(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "stddev_value": F.stddev_samp(value),
            "peak_ts": F.timestamp_micros(day_end_micros - packed_peak % day_micros),
        }

    dated_readings = readings.filter("city_id is not null").withColumn(
        "utc_day", utc_day()
    )
    return aggregate_per_pollutant(
        dated_readings, ["city_id", "utc_day"], build_aggregates
    )


def compute_monthly_rollup(
    readings: DataFrame, alerts: DataFrame, cities: DataFrame
) -> DataFrame:
    """Roll up monthly reading counts, alert counts and mean PM2.5 at city, country and world grain."""
    events = readings.select(
        "city_id",
        "ts",
        null_if_negative("pm25").alias("pm25"),
        F.lit(False).alias("alert"),
    ).unionByName(
        alerts.select("city_id", "ts", F.lit(True).alias("alert")),
        allowMissingColumns=True,
    )
    city_months = events.groupBy(
        F.trunc(utc_day(), "month").alias("month_start"), "city_id"
    ).agg(
        F.count_if(~F.col("alert")).alias("readings"),
        F.count_if("alert").alias("alerts"),
        F.count("pm25").alias("pm25_values"),
        F.sum("pm25").alias("pm25_sum"),
    )
    keys = ("month_start", "country", "city_id")
    grain = (
        F.when(F.grouping("country") == 1, "world")
        .when(F.grouping("city_id") == 1, "country")
        .otherwise("city")
    )
    return (
        city_months.join(cities, "city_id")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            grain.alias("grain"),
            F.count_if(F.col("readings") > 0).alias("cities"),
            *(
                F.sum(name).alias(name)
                for name in ("readings", "alerts", "pm25_values", "pm25_sum")
            ),
        )
        .select(
            "month_start",
            "grain",
            "country",
            "city_id",
            "cities",
            "readings",
            "alerts",
            Summary.mean("pm25"),
        )
    )


def compute_daily_cycle(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute mean PM2.5, NO2 and ozone by local solar hour, separately for weekdays and weekends.

    Readings are pre-aggregated by UTC hour of the week, so the dimension is joined to at most 168 rows per city.
    """
    summary = Summary(Field("hour_of_week", "bigint"), ("pm25", "no2", "o3"))
    hour_of_week = F.pmod(time_bucket("ts", HOUR) + _EPOCH_HOUR_OF_WEEK, HOURS_PER_WEEK)
    valid_cities = cities.filter(F.col("longitude").between(-180, 180))
    local_hour_of_week = F.pmod(
        F.col("hour_of_week") + F.floor((F.col("longitude") * 2 + 15) / 30),
        HOURS_PER_WEEK,
    )
    return (
        summary.of(readings.withColumn("hour_of_week", hour_of_week))
        .join(valid_cities, "city_id")
        .groupBy(
            "city_id",
            (local_hour_of_week >= 5 * 24).alias("weekend"),
            (local_hour_of_week % 24).cast("int").alias("local_hour"),
        )
        .agg(*summary.totals())
        .select(
            "city_id",
            "weekend",
            "local_hour",
            "readings",
            *map(summary.mean, summary.pollutants),
        )
    )


def compute_exact_percentiles(
    readings: DataFrame, percentiles: tuple[int, ...] = (50, 90, 98)
) -> DataFrame:
    """Compute exact nearest-rank percentiles per city and pollutant. Results are always observed values.

    Cities that fit in one task are sorted in memory. Skewed cities use cumulative value counts.
    """
    keys = ["city_id", "pollutant"]
    non_skewed, skewed = split_skewed_keys(
        readings.filter("city_id is not null"), ["city_id"], "record_id"
    )

    def collect_sorted(_: str, value: Column) -> dict[str, Column]:
        return {"sorted": F.sort_array(F.collect_list(to_hundredths(value)))}

    ranks = {
        f"p{percent}": F.ceil(F.col("samples") * percent / 100).cast("int")
        for percent in percentiles
    }
    non_skewed_result = aggregate_per_pollutant(
        non_skewed.repartition("city_id"), ["city_id"], collect_sorted
    ).select(
        *keys,
        "samples",
        *(
            from_hundredths(F.element_at("sorted", rank)).alias(name)
            for name, rank in ranks.items()
        ),
    )
    if skewed is None:
        return non_skewed_result

    values = skewed.select(
        "city_id", unpivot_measures(POLLUTANTS, lambda name: {"value": F.col(name)})
    )
    skewed_result = (
        with_cumulative_counts(
            values.filter("value >= 0").groupBy(*keys, "value").count(), keys, "value"
        )
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("samples"),
            *(percentile("value", p).alias(f"p{p}") for p in percentiles),
        )
    )
    return non_skewed_result.unionByName(skewed_result)


def estimate_weekly_percentiles(
    readings: DataFrame,
    cities: DataFrame,
    percentiles: tuple[int, ...] = (50, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per country, week and pollutant using mergeable sketches of bounded size."""
    probabilities = [percent / 100 for percent in percentiles]
    aggregated = aggregate_per_pollutant(
        with_city(readings, cities, "record_id", "country"),
        ["country", week_start().alias("week_start")],
        lambda _, value: {
            "estimates": F.percentile_approx(
                value.cast("double"), probabilities, round(1 / rank_error)
            )
        },
    )
    estimates = {
        f"p{percent}": F.col("estimates")[index]
        for index, percent in enumerate(percentiles)
    }
    return aggregated.withColumns(estimates).drop("estimates")


def compute_correlations(readings: DataFrame, min_samples: int = 3) -> DataFrame:
    """Compute the Pearson correlation per city and pollutant pair, on a log scale so that no single spike dominates."""
    log_values = readings.filter("city_id is not null").select(
        "city_id", *(F.log1p(null_if_negative(p)).alias(p) for p in POLLUTANTS)
    )
    pairs = list(combinations(POLLUTANTS, 2))
    pair_structs = (
        F.expr(f"struct({index} AS pair, {a} AS a, {b} AS b)")
        for index, (a, b) in enumerate(pairs)
    )
    pollutant_a, pollutant_b = (
        F.get(F.lit(list(names)), F.col("pair")) for names in zip(*pairs, strict=True)
    )
    return (
        log_values.select("city_id", F.inline(F.array(*pair_structs)))
        .filter("a is not null and b is not null")
        .groupBy("city_id", "pair")
        .agg(F.count("*").alias("samples"), pearson("a", "b").alias("correlation"))
        .filter(F.col("samples") >= min_samples)
        .select(
            "city_id",
            pollutant_a.alias("pollutant_a"),
            pollutant_b.alias("pollutant_b"),
            "samples",
            "correlation",
        )
    )


def compute_aqi_transitions(readings: DataFrame) -> DataFrame:
    """Compute each city's AQI transition counts and probabilities between consecutive hours."""
    hourly = readings.filter(F.col("city_id").isNotNull() & is_valid_aqi()).withColumn(
        "hour", time_bucket("ts", HOUR)
    )
    hourly_aqi = last_per_key(hourly, ["city_id", "hour"], ["ts", "record_id"], ["aqi"])
    by_hour = Window.partitionBy("city_id").orderBy("hour")
    next_hour_aqi = F.when(
        F.lead("hour").over(by_hour) == F.col("hour") + 1, F.lead("aqi").over(by_hour)
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("city_id", "from_aqi")
    )
    return (
        hourly_aqi.select(
            "city_id", F.col("aqi").alias("from_aqi"), next_hour_aqi.alias("to_aqi")
        )
        .filter("to_aqi is not null")
        .groupBy("city_id", "from_aqi", "to_aqi")
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", F.col("transitions") / total_outgoing)
    )
