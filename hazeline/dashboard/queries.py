"""Dashboard datasets, run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.dashboard import panels
from hazeline.dashboard.refresh import Dashboard
from hazeline.schema import READINGS
from hazeline.sources.dataset import Dataset
from hazeline.sources.workspace import create_workspace


def city_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current air quality in each city."""
    dataset = Dataset(spark, data_dir)
    return panels.cards(dataset.readings, dataset.cities)


def compare_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by their latest PM2.5 and by their latest AQI."""
    return panels.comparison(city_cards(spark, data_dir)).drop("ts")


def pm25_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full PM2.5 history of all cities, numbered chronologically."""
    dataset = Dataset(spark, data_dir)
    return panels.trend(dataset.readings, dataset.cities)


def trend_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the PM2.5 trend to at most four points per city and six-hour bucket."""
    dataset = Dataset(spark, data_dir)
    return panels.downsample_trend(dataset.readings, dataset.cities)


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 alerts."""
    dataset = Dataset(spark, data_dir)
    return panels.get_latest_alerts(dataset.alerts, dataset.cities).drop("city_id")


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's alert counts and all-clear flag."""
    return panels.build_alert_banner(recent_alerts(spark, data_dir))


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 readings."""
    dataset = Dataset(spark, data_dir)
    return panels.get_latest_readings(dataset.readings, dataset.cities).drop("city_id")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all panels, once without and once with a mirror configured, and summarise the output."""
    dataset = Dataset(spark, data_dir)

    def run_refresh(store: str, mirror: Dataset | None) -> DataFrame:
        dashboard = Dashboard(spark, create_workspace(spark, f"{store}-dashboard"))
        dashboard.refresh(dataset, mirror)
        return dashboard.summary().select(F.lit(store).alias("store"), "*")

    return run_refresh("primary", None).unionByName(
        run_refresh("mirror", dataset.mirror(READINGS))
    )
