"""Materialize the dashboard panels as tables for the front end."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.dashboard import panels
from hazeline.schema import ALERTS, CITIES, READINGS
from hazeline.sources.table import Table
from hazeline.sources.warehouse import Store
from hazeline.sources.workspace import short_lived_stages

# Maps each panel name to the value column it displays.
PANEL_VALUES = {
    "cards": "pm25",
    "compare_pm25": "metric_value",
    "compare_aqi": "metric_value",
    "trend": "pm25",
    "recent_readings": "pm25",
    "recent_alerts": "measured_value",
}


class Dashboard:
    """Panel tables stored under ``path``. Each panel is replaced atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._tables = {
            panel: Table(spark, f"{path}/{panel}") for panel in PANEL_VALUES
        }

    @short_lived_stages()
    def refresh(self, primary: Store, replica: Store | None = None) -> None:
        """Rebuild every panel, reading from ``replica`` if provided to reduce load on the primary."""
        store = replica or primary
        readings = store.read(READINGS)
        alerts = store.read(ALERTS)
        cities = store.read(CITIES)
        self._tables["cards"].replace(panels.cards(readings, cities))
        ranked = panels.comparison(self.panel("cards"))
        for metric in panels.COMPARISON_MEASURES:
            self._tables[f"compare_{metric}"].replace(
                ranked.filter(F.col("metric") == metric)
            )
        self._tables["trend"].replace(panels.trend(readings, cities))
        self._tables["recent_readings"].replace(
            panels.get_latest_readings(readings, cities)
        )
        self._tables["recent_alerts"].replace(panels.get_latest_alerts(alerts, cities))

    def panel(self, name: str) -> DataFrame:
        """Read the latest version of a panel."""
        return self._tables[name].read()

    def summary(self) -> DataFrame:
        """Return each panel's row count, city count, time range and value sum, to detect stale or empty panels."""
        return reduce(DataFrame.unionByName, map(self._describe, PANEL_VALUES))

    def _describe(self, name: str) -> DataFrame:
        return self.panel(name).agg(
            F.lit(name).alias("panel"),
            F.count("*").alias("shown"),
            F.count_distinct("city_id").alias("cities"),
            F.min("ts").alias("oldest_ts"),
            F.max("ts").alias("newest_ts"),
            F.sum(PANEL_VALUES[name]).cast("decimal(22,2)").alias("value_sum"),
            F.when(F.lit(name == "recent_alerts"), F.count("*") == 0).alias(
                "all_clear"
            ),
        )
