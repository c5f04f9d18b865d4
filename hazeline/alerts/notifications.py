"""Notification throttling for alerts.

After a notification, alerts for the same city and pollutant are suppressed for a quiet period, unless a critical
alert follows a non-critical notification. Whether an alert is sent therefore depends on all earlier decisions.
A series that fits in one task is folded sequentially. In a larger series, each alert points to the alert that
would be sent after it, and the chain from the first alert is resolved by pointer jumping.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.measures import is_critical
from hazeline.functions.time import HOUR, MICROS_PER_SECOND
from hazeline.operators.graph import traverse_chains
from hazeline.operators.ranking import with_row_number, with_range_block
from hazeline.operators.series import with_running_aggregates
from hazeline.operators.skew import split_skewed_keys

SERIES_KEY = ["city_id", "pollutant"]
SORT_COLUMNS = [*SERIES_KEY, "micros", "alert_id"]
_SENT_COLUMNS = ["alert_id", *SERIES_KEY, "micros", "alert_level", "place", "end"]


def select_notifications(alerts: DataFrame, quiet_seconds: int = 6 * HOUR) -> DataFrame:
    """Return the alerts to send, each with its ``reason`` and the number suppressed after it (``held_back``)."""
    if quiet_seconds <= 0:
        raise ValueError("the quiet time must be positive")
    quiet_micros = quiet_seconds * MICROS_PER_SECOND
    alert_log = alerts.dropna(subset=SERIES_KEY).select(
        "alert_id",
        *SERIES_KEY,
        F.unix_micros("ts").alias("micros"),
        "alert_level",
        is_critical().alias("critical"),
    )
    unskewed, skewed = split_skewed_keys(alert_log, SERIES_KEY, "alert_id")
    sent = _select_sent_by_fold(unskewed, quiet_micros)
    if skewed is not None:
        sent = sent.unionByName(_select_sent_by_pointer_jumping(skewed, quiet_micros))

    series_window = Window.partitionBy(*SERIES_KEY).orderBy("place")
    elapsed = F.col("micros") - F.lag("micros").over(series_window)
    reason = (
        F.when(elapsed.isNull(), "first")
        .when(elapsed >= quiet_micros, "reminder")
        .otherwise("escalation")
    )
    suppressed_count = (
        F.coalesce(F.lead("place").over(series_window), "end") - F.col("place") - 1
    )
    return sent.select(
        "alert_id",
        *SERIES_KEY,
        F.timestamp_micros("micros").alias("ts"),
        "alert_level",
        reason.alias("reason"),
        suppressed_count.cast("bigint").alias("held_back"),
    )


def _select_sent_by_fold(alert_log: DataFrame, quiet_micros: int) -> DataFrame:
    """Select the alerts to send with a sequential fold. Each series must fit in one task.

    Each row includes its position (``place``) and the exclusive ``end`` position of its series.
    """

    def append_if_due(acc: Column, alert: Column) -> Column:
        last_sent = F.element_at(acc, -1)
        is_due = (alert.micros - last_sent.micros >= quiet_micros) | (
            alert.critical & ~last_sent.critical
        )
        return F.when(is_due, F.concat(acc, F.array(alert))).otherwise(acc)

    ordered = F.sort_array(
        F.collect_list(F.struct("micros", "alert_id", "alert_level", "critical"))
    )
    numbered = F.transform(
        ordered, lambda alert, index: alert.withField("place", index)
    )
    series = (
        alert_log.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(numbered.alias("alerts"), F.count("*").alias("end"))
    )
    return series.select(
        "*", F.inline(F.aggregate("alerts", F.slice("alerts", 1, 1), append_if_due))
    ).select(*_SENT_COLUMNS)


def _select_sent_by_pointer_jumping(
    alert_log: DataFrame, quiet_micros: int
) -> DataFrame:
    """Select the same alerts as ``_select_sent_by_fold`` without collecting a whole series into one task."""
    numbered = with_row_number(alert_log, SORT_COLUMNS, "place")
    bounds = numbered.groupBy(*SERIES_KEY).agg(
        F.min("place").alias("first"), (F.max("place") + 1).alias("end")
    )
    chains = traverse_chains(
        bounds.select(F.col("first").alias("node")),
        _find_successors(numbered, quiet_micros),
    )
    return (
        numbered.join(chains.toDF("place"), "place")
        .join(bounds, SERIES_KEY)
        .select(*_SENT_COLUMNS)
    )


def _find_successors(numbered: DataFrame, quiet_micros: int) -> DataFrame:
    """Map each alert's position (``node``) to the ``next`` position to send, assuming that alert was sent.

    A marker row is added at the end of each alert's quiet period and sorts before any alerts with that timestamp.
    """
    alerts = numbered.select(
        *SERIES_KEY, "micros", F.col("place").alias("node"), "place", "critical"
    )
    markers = numbered.select(
        *SERIES_KEY,
        (F.col("micros") + quiet_micros).alias("micros"),
        F.col("place").alias("node"),
    )
    order_by = ["micros", "place", "node"]
    timeline = with_range_block(
        alerts.unionByName(markers, allowMissingColumns=True), [*SERIES_KEY, *order_by]
    )
    aggregates = {
        "next_alert": (F.min, "place"),
        "next_critical": (F.min, F.when(F.col("critical"), F.col("place"))),
    }
    candidate = F.when(F.col("place").isNull(), F.col("next_alert")).when(
        ~F.col("critical"), F.col("next_critical")
    )
    return (
        with_running_aggregates(
            timeline, SERIES_KEY, F.col("block"), order_by, aggregates, backwards=True
        )
        .filter(candidate.isNotNull())
        .groupBy("node")
        .agg(F.min(candidate).alias("next"))
    )
