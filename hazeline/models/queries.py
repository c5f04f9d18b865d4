"""Entry points that train and apply the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.models import (
    anomalies,
    apportionment,
    clustering,
    forecasting,
    imputation,
    influences,
)
from hazeline.sources.dataset import Dataset


def forecast_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day hourly PM2.5 for the last week and log the forecast and baseline errors."""
    forecasts = forecasting.forecast_next_day(Dataset(spark, data_dir).readings)
    forecasting.report_errors(forecasts)
    return forecasts


def alert_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, for the last week, the probability that a city within the PM2.5 limit exceeds it within three hours."""
    return forecasting.predict_exceedance_risk(Dataset(spark, data_dir).readings)


def impute_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict AQI from the pollutants, for missing or out-of-range values and for the last week."""
    return imputation.predict_aqi(Dataset(spark, data_dir).readings)


def cluster_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into five clusters by pollutant profile."""
    return clustering.city_clusters(Dataset(spark, data_dir).readings)


def unusual_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that deviate from their city's typical pollutant profile."""
    return anomalies.detect_anomalies(Dataset(spark, data_dir).readings)


def source_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each city's pollution across four learned source profiles."""
    data = Dataset(spark, data_dir)
    return apportionment.estimate_source_contributions(data.readings, data.cities)


def weather_traffic_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each city's PM2.5 and its spikes relate to wind, rain, temperature, traffic and industry."""
    data = Dataset(spark, data_dir)
    return influences.estimate_factor_effects(
        data.readings,
        influences.aggregate_hourly_conditions(data.conditions),
        data.cities,
    )
