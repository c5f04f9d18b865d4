"""Spatial queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.geo import maps, neighbours, polling, smog
from hazeline.sources.dataset import Dataset


def nearest_reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's three nearest neighbours with a fresh PM2.5 reading."""
    dataset = Dataset(spark, data_dir)
    return neighbours.find_nearest_fresh_neighbours(dataset.readings, dataset.cities)


def local_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a city's PM2.5 is well above its neighbours' median."""
    dataset = Dataset(spark, data_dir)
    return neighbours.find_hotspots(dataset.readings, dataset.cities)


def neighbour_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many hours each city's PM2.5 leads or lags that of its nearest neighbours."""
    dataset = Dataset(spark, data_dir)
    return neighbours.compute_lead_lag(dataset.readings, dataset.cities)


def pollution_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate current PM2.5 onto a 0.1-degree grid."""
    dataset = Dataset(spark, data_dir)
    return maps.interpolate_grid(dataset.readings, dataset.cities)


def regional_smog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find smog events spanning neighbouring cities and consecutive days."""
    dataset = Dataset(spark, data_dir)
    return smog.find_smog_events(dataset.readings, dataset.cities)


def reduced_polling_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a non-redundant set of cities to poll so that every city has a polled city nearby."""
    return polling.select_polling_cities(Dataset(spark, data_dir).cities)
