"""Regress each city's PM2.5 on weather, traffic and industry factors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.measures import unpivot_measures, null_if_negative
from hazeline.functions.time import HOUR, time_bucket
from hazeline.models.common import fit_gaussians
from hazeline.operators.resample import hourly_means

FACTORS = ("wind", "rain", "temperature", "traffic", "industry")

# Fraction of a city's hourly values in each tail that is treated as outliers (spurious zeros and spikes).
_OUTLIER_FRACTION = 0.01


def aggregate_hourly_conditions(reports: DataFrame) -> DataFrame:
    """Average each factor in the station reports by ``city_id`` and ``hour``.

    Negative values are fault codes, except for temperature. Hourly means are winsorized per city.
    """
    means = (
        F.avg(F.col(name) if name == "temperature" else null_if_negative(name)).cast(
            "double"
        )
        for name in FACTORS
    )
    by_hour = reports.filter("city_id is not null").groupBy(
        "city_id", time_bucket("ts", HOUR)
    )
    hourly = by_hour.agg(*means).toDF("city_id", "hour", *FACTORS)

    def winsorize(name: str) -> Column:
        bounds = F.percentile(name, [_OUTLIER_FRACTION, 1 - _OUTLIER_FRACTION]).over(
            Window.partitionBy("city_id")
        )
        return F.when(
            F.col(name).isNotNull(),
            F.sort_array(F.array_append(bounds, F.col(name)))[1],
        )

    return hourly.withColumns({name: winsorize(name) for name in FACTORS})


def estimate_factor_effects(
    readings: DataFrame,
    conditions: DataFrame,
    cities: DataFrame,
    min_hours: int = 48,
    spike_stddevs: float = 2.0,
) -> DataFrame:
    """Regress each city's hourly log PM2.5 on all columns of ``conditions`` except ``city_id`` and ``hour``.

    Per city and ``factor``, ``effect_percent`` is the change in PM2.5 associated with a one standard deviation
    increase in the factor, holding the others constant, and ``t_value`` is that effect over its standard error.
    ``level_in_spikes`` is the factor's mean z-score over the city's ``spike_hours``.
    These are associations, and consecutive hours are autocorrelated, so the t values are optimistic.

    Every city with readings gets one row per factor and is fitted on its available factors. Rows without
    estimates give a ``reason``: ``no_pm25``, ``too_little_data`` for a fit, ``not_reported`` (the factor covers
    fewer than ``min_hours``) or ``constant`` (the factor does not vary).
    """
    factors = [name for name in conditions.columns if name not in ("city_id", "hour")]
    city_window = Window.partitionBy("city_id")
    log_pm25 = F.log1p("mean")
    reported = F.struct(
        *(
            (F.count(name).over(city_window) >= min_hours).alias(name)
            for name in factors
        )
    )
    hourly = (
        hourly_means(readings, "pm25")
        .join(conditions, ["city_id", "hour"])
        .withColumn("reported", reported)
        .withColumns(
            {
                name: F.when(F.col("reported")[name], F.col(name)).otherwise(0.0)
                for name in factors
            }
        )
        .dropna()
    )
    is_spike = log_pm25 > F.avg(log_pm25).over(
        city_window
    ) + spike_stddevs * F.stddev_pop(log_pm25).over(city_window)
    fitted = fit_gaussians(
        hourly.withColumns({"level": log_pm25, "spike": is_spike}),
        "city_id",
        ["level", *factors],
        min_hours,
        F.count_if("spike").alias("spike_hours"),
        F.struct(
            *(
                F.avg(F.when(F.col("spike"), F.col(name))).alias(name)
                for name in factors
            )
        ).alias("in_spikes"),
        F.struct(
            *(F.bool_or(F.col("reported")[name]).alias(name) for name in factors)
        ).alias("reported"),
        optional=factors,
    )

    # Derive the regression coefficients from the precision matrix, whose first row corresponds to the response.
    size = len(factors) + 1
    precision = F.col("precision")
    degrees_of_freedom = F.col("samples") - F.array_size(
        F.array_remove("varying", False)
    )

    def build_factor_stats(factor: str) -> dict[str, Column]:
        factor_idx = factors.index(factor) + 1
        diagonal_idx = factor_idx * size + factor_idx
        stddev = F.sqrt(F.col("covariance")[diagonal_idx])
        partial_correlation = -precision[factor_idx] / F.sqrt(
            precision[0] * precision[diagonal_idx]
        )
        reason = (
            F.when(~F.col("has_pm25"), "no_pm25")
            .when(precision.isNull(), "too_little_data")
            .when(~F.col("reported")[factor], "not_reported")
            .when(~F.col("varying")[factor_idx], "constant")
        )
        estimates = {
            "effect_percent": F.expm1(-precision[factor_idx] / precision[0] * stddev)
            * 100,
            "t_value": partial_correlation
            * F.sqrt(degrees_of_freedom / (1 - partial_correlation**2)),
            "level_in_spikes": (F.col("in_spikes")[factor] - F.col("means")[factor_idx])
            / stddev,
        }
        return {
            name: F.when(reason.isNull(), value) for name, value in estimates.items()
        } | {"reason": reason}

    pm25_coverage = readings.groupBy("city_id").agg(
        (F.count(null_if_negative("pm25")) > 0).alias("has_pm25")
    )
    city_fits = cities.join(pm25_coverage, "city_id").join(fitted, "city_id", "left")
    return city_fits.select(
        "city_id",
        "city_name",
        unpivot_measures(factors, build_factor_stats, "factor"),
        F.col("samples").alias("hours"),
        "spike_hours",
        (1 - 1 / (precision[0] * F.col("covariance")[0])).alias("r_squared"),
    )
