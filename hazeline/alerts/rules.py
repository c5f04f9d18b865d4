"""Threshold rule evaluation. The readings are scanned once, regardless of the number of rules."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.measures import unpivot_measures, severity
from hazeline.functions.time import utc_day
from hazeline.operators.joins import lookup_join
from hazeline.schema import (
    ALERTS,
    MEASURE_TYPE,
    CONCENTRATION_TYPE,
    LIMITS,
    MEASURES,
    POLLUTANTS,
)
from hazeline.sources.table import Table

log = logging.getLogger(__name__)


def violated_rule_count(limits: Mapping[str, float] = LIMITS) -> Column:
    """Count the ``limits`` that a reading strictly exceeds."""
    return sum(
        (F.when(F.col(name) > limit, 1).otherwise(0) for name, limit in limits.items()),
        F.lit(0),
    )


def raise_alerts(
    readings: DataFrame, limits: Mapping[str, float] = LIMITS
) -> DataFrame:
    """Return one row per reading and violated rule, keeping the reading's non-measure columns.

    Values are compared before rounding, so 35.004 raises an alert but shows as 35.00. Alerts with a null or
    negative ``city_id`` have a null ``pollutant`` and ``threshold``; ``rule_name`` always identifies the rule.
    """
    passthrough_columns = [name for name in readings.columns if name not in MEASURES]
    rule_checks = unpivot_measures(
        limits,
        lambda name: {
            "value": F.col(name).cast("double"),
            "limit": F.lit(float(limits[name])),
        },
        "rule_name",
    )
    rule = F.col("rule_name")
    value = F.col("value")
    limit = F.col("limit")
    has_valid_city = F.col("city_id") >= 0
    return (
        readings.select(*passthrough_columns, rule_checks)
        .filter(value > limit)
        .select(
            *passthrough_columns,
            rule,
            F.when(has_valid_city, rule).alias("pollutant"),
            F.when(has_valid_city, limit.try_cast(CONCENTRATION_TYPE)).alias(
                "threshold"
            ),
            value.try_cast(CONCENTRATION_TYPE).alias("measured_value"),
            severity(rule, value, limit).alias("alert_level"),
        )
    )


def explode_measured_values(names: tuple[str, ...] = MEASURES) -> Column:
    """Return a generator column that unpivots a reading into a ``pollutant`` and ``measured_value`` per measure."""
    return unpivot_measures(
        names, lambda name: {"measured_value": F.col(name).cast(MEASURE_TYPE)}
    )


def validate_rules(rules: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each rule's validation error, or null if the rule is valid."""
    is_known = F.col("pollutant").isin(*MEASURES)
    is_finite = F.abs("threshold") < float("inf")
    error = (
        F.when(is_known & is_finite, None)
        .when(is_known, "bad_threshold")
        .otherwise("unknown_measure")
    )
    return rules.withColumn("problem", error)


def evaluate_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the alerts that each valid rule would have raised on the stored ``readings``."""
    valid_rules = validate_rules(rules).filter("problem is null").drop("problem")
    # Most values are below every threshold for their measure, so filter them out before the join.
    min_thresholds = dict(valid_rules.groupBy("pollutant").min("threshold").collect())

    def candidate_fields(name: str) -> dict[str, Column]:
        exceeds_min = F.col(name).cast("double") > min_thresholds.get(
            name, float("inf")
        )
        return {"measured_value": F.when(exceeds_min, F.col(name).cast(MEASURE_TYPE))}

    candidates = readings.select(
        "record_id", "city_id", "ts", unpivot_measures(MEASURES, candidate_fields)
    )
    value = F.col("measured_value").cast("double")
    threshold = F.col("threshold")
    return (
        lookup_join(
            candidates.filter("measured_value is not null"),
            valid_rules,
            ["pollutant"],
            "record_id",
        )
        .filter(value > threshold)
        .withColumn("alert_level", severity(F.col("pollutant"), value, threshold))
        .select("rule_id", "record_id", "rule_set", *ALERTS.columns[1:])
    )


def backfill_alerts(readings: DataFrame, rules: DataFrame, target: Table) -> DataFrame:
    """Overwrite the stored alerts of the given rule sets and return the rules skipped as invalid.

    ``target`` must be partitioned by rule set. Partitions for rule sets not in ``rules`` are left unchanged.
    """
    invalid_rules = validate_rules(rules).filter("problem is not null")
    for error, count, first_rule_id in (
        invalid_rules.groupBy("problem").agg(F.count("*"), F.min("rule_id")).collect()
    ):
        log.warning(
            "skipped %d rules, the first of them rule %d: %s",
            count,
            first_rule_id,
            error,
        )
    target.replace(evaluate_rules(readings, rules), target.partitions_of(rules))
    return invalid_rules


def sweep_thresholds(
    readings: DataFrame, step: int = 5, num_steps: int = 400
) -> DataFrame:
    """Count alerts, cities and city-days per pollutant at each of ``num_steps`` thresholds, ``step`` apart.

    Each value is bucketed by the number of thresholds below it (``rung``). A descending cumulative sum of the bucket
    counts gives the totals for all thresholds at once. A city or city-day is counted in its highest bucket.
    """
    max_bucket = 2 * num_steps

    def bucket_fields(name: str) -> dict[str, Column]:
        return {
            "rung": F.when(
                F.col(name) > step,
                F.least(
                    F.ceil(F.col(name).cast("double") / step) - 1, F.lit(max_bucket)
                ),
            )
        }

    def bucketize(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            unpivot_measures(POLLUTANTS, bucket_fields), F.lit(kind).alias("kind")
        ).filter("rung is not null")

    max_values = [F.max(name).alias(name) for name in POLLUTANTS]
    city_days = (
        readings.filter("city_id is not null")
        .groupBy("city_id", utc_day())
        .agg(*max_values)
    )
    all_buckets = readings.sparkSession.range(
        1, max_bucket + 1, numPartitions=1
    ).select(
        unpivot_measures(POLLUTANTS, lambda _: {"rung": F.col("id")}),
        F.lit(None).alias("kind"),
    )
    dfs_by_kind = {
        "alerts": readings,
        "cities": city_days.groupBy("city_id").agg(*max_values),
        "city_days": city_days,
    }
    bucketed = all_buckets
    for kind, df in dfs_by_kind.items():
        bucketed = bucketed.unionByName(bucketize(df, kind))

    descending_window = Window.partitionBy("pollutant").orderBy(F.desc("rung"))
    cumulative_counts = (
        F.sum(F.count_if(F.col("kind") == kind)).over(descending_window).alias(kind)
        for kind in dfs_by_kind
    )
    histograms = (
        bucketed.groupBy("pollutant", "rung")
        .agg(*cumulative_counts)
        .groupBy("pollutant")
        .agg(
            F.sort_array(F.collect_list(F.struct("rung", *dfs_by_kind))).alias("ladder")
        )
    )
    # The critical alert count at a threshold equals the alert count at twice that threshold.
    critical_count = F.element_at("ladder", (F.col("rung") * 2).cast("int")).alerts
    return histograms.select("*", F.inline(F.slice("ladder", 1, num_steps))).select(
        "pollutant",
        (F.col("rung") * step).cast("int").alias("threshold"),
        "alerts",
        critical_count.alias("critical_alerts"),
        "cities",
        "city_days",
    )
