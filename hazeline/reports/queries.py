"""Reports, run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.reports import exposure, rankings, smoothing, summaries, trends
from hazeline.sources.dataset import Dataset


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics per city and pollutant."""
    return summaries.compute_daily_statistics(Dataset(spark, data_dir).readings)


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly pollution and alerts per city, with country and global totals."""
    data = Dataset(spark, data_dir)
    return summaries.compute_monthly_rollup(data.readings, data.alerts, data.cities)


def daily_cycle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical pollution by local hour on weekdays and weekends."""
    data = Dataset(spark, data_dir)
    return summaries.compute_daily_cycle(data.readings, data.cities)


def city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th and 98th percentiles of each pollutant per city."""
    return summaries.compute_exact_percentiles(Dataset(spark, data_dir).readings)


def approx_country_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate weekly median, 95th and 99th percentiles of each pollutant per country."""
    data = Dataset(spark, data_dir)
    return summaries.estimate_weekly_percentiles(data.readings, data.cities)


def pollutant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise pollutant correlations per city."""
    return summaries.compute_correlations(Dataset(spark, data_dir).readings)


def aqi_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's transition probabilities between AQI levels within an hour."""
    return summaries.compute_aqi_transitions(Dataset(spark, data_dir).readings)


def daily_max_8h_ozone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily maximum eight-hour ozone mean."""
    return exposure.compute_daily_peak_ozone(Dataset(spark, data_dir).readings)


def aqi_exposure_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent in each AQI category per city and day."""
    return exposure.time_per_category(Dataset(spark, data_dir).readings)


def exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each city's mean exceeded a limit, and find its longest streak."""
    return exposure.count_exceedance_days(Dataset(spark, data_dir).readings)


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of readings above a limit, with their start, end, peak and severity."""
    return exposure.episodes(Dataset(spark, data_dir).readings)


def rolling_24h_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour PM2.5 mean and maximum at every reading."""
    return smoothing.trailing_day(Dataset(spark, data_dir).readings)


def smoothed_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's exponentially weighted moving average of PM2.5, with a three-hour half-life."""
    return smoothing.fading_mean(Dataset(spark, data_dir).readings)


def weekly_city_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by weekly mean PM2.5, with week-over-week changes."""
    data = Dataset(spark, data_dir)
    return rankings.rank_cities_weekly(data.readings, data.cities)


def country_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure PM2.5 inequality across the cities of each country."""
    data = Dataset(spark, data_dir)
    return rankings.compute_disparity(data.readings, data.cities)


def city_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a long-term linear trend per city and pollutant."""
    return trends.fit_linear_trends(Dataset(spark, data_dir).readings)


def city_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day of each city's largest PM2.5 level shift."""
    return trends.detect_level_shifts(Dataset(spark, data_dir).readings)
