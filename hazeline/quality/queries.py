"""Data-quality checks, run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.quality import faults, profiles
from hazeline.sources.dataset import Dataset


def duplicate_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ``(city_id, ts)`` keys, whether their values are identical or conflicting."""
    return profiles.find_duplicate_keys(Dataset(spark, data_dir).readings)


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, invalid and distinct value counts and the value range per measure and day."""
    return profiles.profile_daily_measures(Dataset(spark, data_dir).readings)


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting coverage per city and day."""
    data = Dataset(spark, data_dir)
    return profiles.compute_coverage(data.readings, data.cities)


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more readings with identical pollutant values."""
    return faults.stuck_runs(Dataset(spark, data_dir).readings)


def pm25_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PM2.5 readings that are outliers for their city and day."""
    return faults.detect_spikes(Dataset(spark, data_dir).readings)


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's PM2.5 to hourly means and interpolate short gaps."""
    return faults.interpolate_hourly_gaps(Dataset(spark, data_dir).readings)
