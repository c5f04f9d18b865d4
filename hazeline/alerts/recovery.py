"""Recovery detection: find when readings return to within the threshold after each alert."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.measures import to_hundredths, unpivot_measures
from hazeline.functions.time import seconds_between
from hazeline.operators.joins import lookup_join
from hazeline.operators.series import with_running_aggregates
from hazeline.operators.skew import BLOCK, TimeBlocks, estimate_task_count
from hazeline.schema import LIMITS
from hazeline.sources.workspace import materialize

RULE_KEY = ["city_id", "pollutant", "threshold"]

# Maximum rules per city for comparing each reading with every rule. Cities with more use value bands instead.
MOST_RULES = 16

# Every threshold, in hundredths, fits in this many bits.
_THRESHOLD_BITS = 27


def find_recoveries(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """For each alert, find its city's first later reading with a value between zero and the alert's threshold."""
    valid_alerts = alerts.dropna(subset=RULE_KEY).filter(
        F.col("pollutant").isin(*LIMITS)
    )
    tasks = estimate_task_count(readings.select("ts").union(alerts.select("ts")))
    blocks = TimeBlocks(
        readings.select("city_id", "ts").union(valid_alerts.select("city_id", "ts"))
    )
    valid_alerts = blocks.add_to(valid_alerts)
    readings = blocks.add_to(readings)
    has_hot_timestamps = blocks.floods is not None
    rules = materialize(valid_alerts.select(*RULE_KEY).distinct())

    rule_counts = rules.groupBy("city_id").count()
    many_rule_cities = materialize(
        rule_counts.filter(F.col("count") > MOST_RULES).select("city_id")
    )

    def filter_by_city(how: str, *dfs: DataFrame) -> list[DataFrame]:
        return [
            lookup_join(df, many_rule_cities, ["city_id"], "block", how) for df in dfs
        ]

    if many_rule_cities.isEmpty():
        recoveries = _find_recoveries_by_rule(
            valid_alerts, readings, rules, tasks, has_hot_timestamps
        )
    else:
        band_recoveries = _find_recoveries_by_band(
            *filter_by_city("left_semi", valid_alerts, readings)
        )
        rules = lookup_join(
            rules, many_rule_cities, ["city_id"], "threshold", "left_anti"
        )
        recoveries = _find_recoveries_by_rule(
            *filter_by_city("left_anti", valid_alerts, readings),
            rules,
            tasks,
            has_hot_timestamps
        ).unionByName(band_recoveries)
    return valid_alerts.join(recoveries, [*RULE_KEY, "ts"], "left").select(
        "alert_id",
        "city_id",
        "pollutant",
        "ts",
        "recovered_at",
        seconds_between("ts", "recovered_at").alias("recovery_seconds"),
        F.col("recovered_at").isNull().alias("still_active"),
    )


def _find_recoveries_by_rule(
    alerts: DataFrame,
    readings: DataFrame,
    rules: DataFrame,
    tasks: int,
    has_hot_timestamps: bool,
) -> DataFrame:
    """Compute ``recovered_at`` per rule and alert timestamp.

    Readings and alerts are shuffled once, by block. Within a block they form one timeline per rule, which is
    scanned in reverse. Each block outputs only its alerts and its first reading within the threshold.
    """
    rule_block_key = [*RULE_KEY, "block"]
    rule = F.struct("pollutant", "threshold")
    is_alert = F.col("threshold").isNotNull()
    micros = F.unix_micros("ts")
    events = readings.filter("city_id is not null").select(*BLOCK, "ts", *LIMITS)
    events = events.unionByName(
        alerts.select(*rule_block_key, "ts"), allowMissingColumns=True
    )
    if has_hot_timestamps:
        # A hot timestamp has too many rows for one task, so pre-aggregate to minimum values and one alert per rule.
        min_values = (
            F.min(F.when(F.col(name) >= 0, F.col(name))).alias(name) for name in LIMITS
        )
        events = materialize(events.groupBy(*rule_block_key, "ts").agg(*min_values))

    alert_micros = F.when(is_alert, micros)
    alert_bounds = events.groupBy(*BLOCK).agg(
        F.min(alert_micros).alias("first"), F.max(alert_micros).alias("last")
    )
    rules_by_city = rules.groupBy("city_id").agg(F.collect_list(rule).alias("rules"))
    block_rules = materialize(
        lookup_join(alert_bounds, rules_by_city, ["city_id"], "block", salts=1)
    )
    applicable_rules = F.inline(
        F.when(is_alert, F.array(rule)).otherwise(F.col("rules"))
    )
    # Rows after a block's last alert are clamped to a single point. Rows before its first alert get a null point.
    point = F.when(micros >= F.col("first"), F.least(micros, F.col("last") + 1))
    value = F.coalesce(
        *(F.when(F.col("pollutant") == name, F.col(name)) for name in LIMITS)
    )
    reverse_window = Window.partitionBy(*rule_block_key).orderBy(
        F.desc_nulls_last("point")
    )
    within_block = materialize(
        events.repartition(tasks, *BLOCK)
        .join(block_rules.repartition(tasks, *BLOCK).hint("shuffle_hash"), BLOCK)
        .select(
            *BLOCK,
            "ts",
            *LIMITS,
            is_alert.alias("alert"),
            point.alias("point"),
            applicable_rules
        )
        .filter(F.col("alert") | value.between(0, F.col("threshold")))
        .groupBy(*rule_block_key, "point")
        .agg(
            F.min(F.when(~F.col("alert"), F.col("ts"))).alias("good"),
            F.bool_or("alert").alias("alert"),
        )
        .withColumn(
            "good_inside",
            F.min("good").over(
                reverse_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("opens", F.lead("alert").over(reverse_window).isNull())
        .filter("alert OR opens")
    )
    later_blocks_window = (
        Window.partitionBy(*RULE_KEY)
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_recovery_ts = F.min(F.least("good", "good_inside")).over(later_blocks_window)
    cross_block = within_block.filter("opens").select(
        *rule_block_key, later_recovery_ts.alias("good_beyond")
    )
    recovered_at = F.coalesce("good_inside", "good_beyond").alias("recovered_at")
    recoveries = within_block.filter("alert").join(cross_block, rule_block_key, "left")
    return recoveries.select(
        *RULE_KEY, F.timestamp_micros("point").alias("ts"), recovered_at
    )


def _find_recoveries_by_band(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute ``recovered_at`` for any number of thresholds, at a fixed cost per row.

    The range from zero to a threshold, in hundredths, is decomposed into dyadic intervals (bands), one per set bit
    of ``threshold + 1``. A reading falls in one band of each width, and an alert recovers at the first later
    reading in any of its bands.
    """
    widths = F.explode(F.sequence(F.lit(0), F.lit(_THRESHOLD_BITS - 1)))
    band_key = ["city_id", "pollutant", "width", "band"]
    values = unpivot_measures(
        LIMITS, lambda name: {"value": to_hundredths(F.col(name).cast("decimal(12,2)"))}
    )
    reading_bands = (
        readings.select(*BLOCK, "ts", values)
        .filter("value >= 0")
        .withColumn("width", widths)
        .withColumns(
            {
                "band": F.call_function("shiftright", F.col("value"), F.col("width")),
                "good": F.col("ts"),
            }
        )
        .drop("value")
    )
    alert_bands = (
        alerts.filter("threshold >= 0")
        .select(*RULE_KEY, "block", "ts", widths.alias("width"))
        .withColumn(
            "band",
            F.call_function(
                "shiftright", to_hundredths("threshold") + 1, F.col("width")
            )
            - 1,
        )
        .filter("band % 2 = 0")
    )
    timeline = materialize(
        reading_bands.unionByName(alert_bands, allowMissingColumns=True).distinct()
    )
    # Readings have a null threshold, so they sort before alerts with the same timestamp.
    recoveries = with_running_aggregates(
        timeline,
        band_key,
        F.col("block"),
        ["ts", "threshold"],
        {"next": (F.min, "good")},
        True,
    )
    return (
        recoveries.filter("threshold is not null")
        .groupBy(*RULE_KEY, "ts")
        .agg(F.min("next").alias("recovered_at"))
    )
