"""Forecast next-day hourly PM2.5 and the probability of an alert in the next few hours.

Features are window aggregates over each city's hourly history. All cities share one small model, so its size
is independent of the number of cities and a city with little history still gets a reasonable prediction.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.time import HOUR, time_bucket
from hazeline.models.common import TEST_DAYS, first_test_day
from hazeline.operators.resample import hourly_means, filter_valid_readings
from hazeline.schema import POLLUTANT_LIMITS
from hazeline.sources.workspace import materialize

log = logging.getLogger(__name__)

MEMORY_DAYS = 14
RIDGE = 1e-4

# Hourly decay factors for the evening level's weights and for the carry-over of its deviation from the recent mean.
_EVENING_DECAY = 0.7
_CARRY_DECAY = 0.9

# Just above the logarithm of the largest storable concentration.
_MAX_LOG_VALUE = 14.0


def forecast_next_day(readings: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecast each hour of the test days from earlier days only; the ``baseline`` is the same hour a day before.

    The model is linear in log space, so it targets the median and is robust to spikes.
    """
    hourly = hourly_means(readings, "pm25").repartition("city_id")
    hourly = hourly.withColumns(
        {
            "day": F.floor(F.col("hour") / 24),
            "clock": F.pmod("hour", 24),
            "label": F.log1p("mean"),
        }
    )
    day_window = Window.partitionBy("city_id", "day")
    recency_weight = F.pow(_EVENING_DECAY, 23 - F.col("clock"))
    hourly = hourly.withColumns(
        {
            "day_level": F.avg("label").over(day_window),
            "evening": F.sum(recency_weight * F.col("label")).over(day_window)
            / F.sum(recency_weight).over(day_window),
        }
    )

    same_hour_window = Window.partitionBy("city_id", "clock").orderBy("day")
    lookback_window = same_hour_window.rangeBetween(-MEMORY_DAYS, -1)
    rolling_mean = F.avg("day_level").over(lookback_window)
    last_evening = F.lag("evening").over(same_hour_window)
    features = {
        "usual_level": rolling_mean,
        "usual_at_this_hour": F.avg("label").over(lookback_window),
        "yesterday": F.lag("day_level").over(same_hour_window),
        "last_evening": last_evening,
        "carry_over": (last_evening - rolling_mean) * F.pow(_CARRY_DECAY, "clock"),
    }
    baseline = F.when(
        F.lag("day").over(same_hour_window) == F.col("day") - 1,
        F.lag("mean").over(same_hour_window),
    )
    samples = materialize(
        hourly.withColumns({**features, "baseline": baseline}).filter(
            "baseline is not null"
        )
    )

    is_test = F.col("day") >= first_test_day(readings, test_days)
    estimator = LinearRegression(solver="normal", regParam=RIDGE)
    score = _fit_linear_score(
        estimator,
        samples.filter(~is_test),
        list(features),
        untrained=F.log1p("baseline"),
    )
    return samples.filter(is_test).select(
        "city_id",
        _hour_start(),
        F.col("mean").alias("actual"),
        "baseline",
        F.expm1(F.least(F.greatest(score, F.lit(0.0)), F.lit(_MAX_LOG_VALUE))).alias(
            "forecast"
        ),
    )


def report_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Log and return the mean absolute error of the ``forecast`` and of the ``baseline``."""
    errors = (
        F.avg(F.abs(F.col(name) - F.col("actual"))).alias(name)
        for name in ("forecast", "baseline")
    )
    result = forecasts.agg(*errors).first().asDict()
    log.info(
        "mean absolute error: forecast %(forecast)s, baseline %(baseline)s", result
    )
    return result


def predict_exceedance_risk(
    readings: DataFrame,
    horizon_hours: int = 3,
    limit: int = POLLUTANT_LIMITS["pm25"],
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Predict the probability of exceeding the limit within the horizon, for each test hour at or below the limit."""
    hourly = (
        filter_valid_readings(readings, "pm25")
        .groupBy("city_id", time_bucket("ts", HOUR).alias("hour"))
        .agg(F.max("pm25").alias("current_max"), F.min("pm25").alias("current_min"))
        .withColumns({"peak": F.log1p("current_max"), "floor": F.log1p("current_min")})
    )
    city_window = Window.partitionBy("city_id").orderBy("hour")
    hourly = hourly.withColumn(
        "coming_max",
        F.max("current_max").over(city_window.rangeBetween(1, horizon_hours)),
    )

    # To avoid target leakage, the typical rise for this hour of day uses only days whose horizon has already elapsed.
    same_hour_window = Window.partitionBy("city_id", F.pmod("hour", 24)).orderBy("hour")
    lookback_window = same_hour_window.rangeBetween(-24 * MEMORY_DAYS, -horizon_hours)
    last_24h_window = city_window.rangeBetween(-23, 0)
    features = {
        "peak": F.col("peak"),
        "floor": F.col("floor"),
        "closeness": F.col("current_max").cast("double") / limit,
        "recent_peak": F.avg("peak").over(city_window.rangeBetween(-2, 0)),
        "day_peak": F.avg("peak").over(last_24h_window),
        "day_share_over": F.avg((F.col("current_max") > limit).cast("int")).over(
            last_24h_window
        ),
        "usual_rise": F.zeroifnull(
            F.avg(F.log1p("coming_max") - F.col("peak")).over(lookback_window)
        ),
    }
    exceeded = F.col("coming_max") > limit
    samples = hourly.withColumns({**features, "label": exceeded.cast("double")})
    samples = materialize(
        samples.filter((F.col("current_max") <= limit) & exceeded.isNotNull())
    )

    first_test_hour = first_test_day(readings, test_days) * 24
    train_df = samples.filter(F.col("hour") + horizon_hours < first_test_hour)
    estimator = LogisticRegression(family="binomial", regParam=RIDGE, tol=1e-5)
    score = _fit_linear_score(estimator, train_df, list(features), untrained=F.lit(0.0))
    return samples.filter(F.col("hour") >= first_test_hour).select(
        "city_id",
        _hour_start(),
        "current_max",
        exceeded.alias("exceeded"),
        (1 / (1 + F.exp(-score))).alias("risk"),
    )


def _fit_linear_score(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
    untrained: Column,
) -> Column:
    """Fit a linear model of ``label`` and return its score as a Column, or ``untrained`` if ``train_df`` is empty."""
    if train_df.isEmpty():
        log.warning("there are no readings before the test days to learn from")
        return untrained
    model = estimator.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(train_df)
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients, strict=True)
    )
    return sum(terms, F.lit(model.intercept))


def _hour_start() -> Column:
    return F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
