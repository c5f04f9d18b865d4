"""Alert analyses, run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.alerts import history, recovery, rules
from hazeline.alerts.notifications import select_notifications
from hazeline.sources.dataset import Dataset
from hazeline.sources.table import Table, text_partition_label
from hazeline.sources.workspace import create_workspace


def backfill_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the alerts that each proposed rule set would have raised over the full history."""
    dataset = Dataset(spark, data_dir)
    target = Table(
        spark, create_workspace(spark, "rule-alerts"), text_partition_label("rule_set")
    )
    rules.backfill_alerts(dataset.readings, dataset.rules, target)
    return target.read()


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each threshold from 5 to 2000 would have raised."""
    return rules.sweep_thresholds(Dataset(spark, data_dir).readings)


def reconcile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the alert log with the stored readings to find missing or duplicate alerts."""
    dataset = Dataset(spark, data_dir)
    return history.reconcile_alerts_with_readings(dataset.readings, dataset.alerts)


def alert_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the recovery time of each alert and flag those that are still active."""
    dataset = Dataset(spark, data_dir)
    return recovery.find_recoveries(dataset.alerts, dataset.readings)


def daily_alert_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cities per country and day by critical hours, then alert hours."""
    dataset = Dataset(spark, data_dir)
    return history.rank_daily_top_cities(dataset.alerts, dataset.cities)


def approx_alerting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct alerting cities per day and trailing week from stored daily sketches."""
    sketches = Table(spark, create_workspace(spark, "alert-sketches"))
    sketches.replace(history.build_daily_sketches(Dataset(spark, data_dir).alerts))
    return history.estimate_alerting_cities(sketches.read())


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the alerts to send, using a six-hour quiet period that only escalations bypass."""
    return select_notifications(Dataset(spark, data_dir).alerts)
