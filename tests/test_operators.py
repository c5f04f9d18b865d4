"""Skew-resistant operators, checked against the plain window functions and loops they replace."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hazeline.alerts import recovery
from hazeline.alerts.notifications import select_notifications
from hazeline.dashboard.panels import (
    build_alert_banner,
    get_latest_alerts,
    get_latest_readings,
)
from hazeline.operators.graph import connected_components
from hazeline.operators.joins import lookup_join
from hazeline.operators.ranking import with_row_number
from hazeline.operators.series import merge_runs, with_running_aggregates
from hazeline.operators.skew import GROUP_ROWS_SETTING, TimeBlocks
from hazeline.reports.smoothing import fading_mean
from hazeline.reports.summaries import compute_exact_percentiles
from tests.comparison import assert_matches_definition, assert_same_table
from tests.rows import alerts, at, cities, make_df, readings, values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    return spark.range(600).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 7, 3)) AS key",
        "nullif(pmod(hash(id div 9), 4), 3) AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(6).selectExpr("id % 3 AS key", "id AS detail")
    assert_same_table(
        lookup_join(skewed, lookup_df, ["key"], "id", how).toArrow(),
        skewed.join(lookup_df, "key", how).toArrow(),
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_with_row_number_matches_window_function(skewed, within):
    df = skewed.dropna(subset="key")
    order_by = [F.desc("value"), "id"]
    expected_df = df.withColumn(
        "place",
        F.row_number()
        .over(Window.partitionBy(*within).orderBy(*order_by))
        .cast("long"),
    )
    actual_df = with_row_number(df, order_by, "place", within).select(
        expected_df.columns
    )
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_carry_across_blocks(skewed, backwards):
    aggregates = {"total": (F.sum, "value"), "lowest": (F.min, "value")}
    window = Window.partitionBy("key").orderBy(F.desc("id") if backwards else "id")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {name: agg(column).over(window) for name, (agg, column) in aggregates.items()}
    )
    actual_df = with_running_aggregates(
        skewed, ["key"], F.expr("id div 25"), ["id"], aggregates, backwards
    )
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_merge_runs_is_independent_of_block_size(skewed, block_size):
    segments_df = skewed.dropna().selectExpr(
        "*", "id AS started", "id AS ended", "1 AS size"
    )
    runs_df = merge_runs(
        segments_df.withColumn("block", F.floor(F.col("id") / block_size)),
        ["key"],
        "block",
        continues=lambda previous: previous("value") == F.col("value"),
        totals={"value": F.max("value"), "size": F.sum("size")},
        keep=F.expr("value > 0 AND size > 1"),
        eligible=F.expr("value > 0"),
    )
    sorted_rows = sorted(values(segments_df, "key", "id", "value"))
    groups = [
        list(rows) for _, rows in groupby(sorted_rows, key=lambda row: (row[0], row[2]))
    ]
    expected = [
        (run[0][0], run[0][1], run[-1][1], len(run))
        for run in groups
        if run[0][2] > 0 and len(run) > 1
    ]
    assert values(runs_df, "key", "started", "ended", "size") == expected


def test_connected_components_on_long_shuffled_path_and_star_graph(spark):
    path = random.Random(1).sample(range(400), 400)
    edges = [
        *zip(path, path[1:], strict=False),
        *((700, node) for node in range(500, 900)),
        (-5, -5),
    ]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges])
    )
    expected = {-5: -5} | dict.fromkeys(path, 0) | dict.fromkeys(range(500, 900), 500)
    assert values(components_df, "node", "component") == sorted(expected.items())


def test_percentiles_match_definition_for_skewed_and_regular_cities(awkward, configure):
    configure({GROUP_ROWS_SETTING: "300"})
    assert_matches_definition(
        compute_exact_percentiles(awkward.readings), "city_percentiles", awkward.folder
    )


@pytest.mark.parametrize("half_life", [60, 10800])
def test_exponential_moving_average_matches_recurrence(awkward, half_life):
    valid_df = awkward.readings.filter("city_id is not null and pm25 >= 0")
    points = {
        (city, ts): float(value)
        for city, ts, value in values(valid_df, "city_id", "ts", "pm25")
    }
    expected, state_by_city = [], {}
    for (city, ts), value in sorted(points.items()):
        previous_ts, smoothed = state_by_city.get(city, (ts, value))
        weight = 0.5 ** ((ts - previous_ts).total_seconds() / half_life)
        state_by_city[city] = ts, weight * smoothed + (1 - weight) * value
        expected.append(state_by_city[city][1])
    result_df = fading_mean(awkward.readings, half_life_seconds=half_life)
    assert values(result_df, "smoothed") == pytest.approx(expected, rel=1e-9, abs=1e-9)
    assert set(values(result_df.filter("city_id = 2"), "smoothed")) == {40.1}


def test_time_blocks_split_days_only_for_skewed_cities(spark):
    events_df = spark.range(2000).selectExpr(
        "if(id % 100 = 0, 2, 1) AS city_id", "timestamp_seconds(id * 86) AS ts"
    )
    block_sizes_df = (
        TimeBlocks(events_df).add_to(events_df).groupBy("city_id", "block").count()
    )
    assert max(values(block_sizes_df.filter("city_id = 1"), "count")) <= 41
    assert values(block_sizes_df.filter("city_id = 2"), "count") == [11, 9]


def test_time_blocks_respect_row_limit_during_burst(spark, configure):
    configure(
        {GROUP_ROWS_SETTING: "50000", "spark.sql.autoBroadcastJoinThreshold": "10m"}
    )
    micros_expr = "if(id = 0, 86000000000, id * 3600)"
    events_df = spark.range(10**6).selectExpr(
        "1 AS city_id", f"timestamp_micros({micros_expr}) AS ts"
    )
    assert (
        max(
            values(
                TimeBlocks(events_df).add_to(events_df).groupBy("block").count(),
                "count",
            )
        )
        <= 50_000
    )


@pytest.mark.parametrize("most_rules", [0, 12])
def test_recoveries_match_definition_for_cities_with_many_thresholds(
    awkward, configure, monkeypatch, most_rules
):
    configure({GROUP_ROWS_SETTING: "50000"})
    monkeypatch.setattr(recovery, "MOST_RULES", most_rules)
    assert_matches_definition(
        recovery.find_recoveries(awkward.alerts, awkward.readings),
        "alert_recovery",
        awkward.folder,
    )


def test_recoveries_scan_measurement_columns_once(sample, configure, monkeypatch):
    configure({GROUP_ROWS_SETTING: "50000"})
    materialize = recovery.materialize
    captured_dfs = []
    monkeypatch.setattr(
        recovery, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    captured_dfs.append(recovery.find_recoveries(sample.alerts, sample.readings))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert (
        sum("FileScan" in line and "pm25#" in line for line in plans.splitlines()) == 1
    )


@pytest.mark.parametrize("group_rows", ["1", "100"])
def test_only_sent_alerts_reset_cooldown(spark, configure, group_rows):
    configure({GROUP_ROWS_SETTING: group_rows})
    levels = {
        15.5: "WARNING",
        16.1: "WARNING",
        31.9: "WARNING",
        32.0: "CRITICAL",
        32.5: "CRITICAL",
        33.0: "WARNING",
    }
    alerts_df = alerts(
        spark,
        *(
            {"ts": at(minutes=minute), "alert_level": level}
            for minute, level in levels.items()
        ),
    )
    assert values(
        select_notifications(alerts_df, quiet_seconds=60),
        "alert_id",
        "reason",
        "held_back",
    ) == [
        (1, "first", 1),
        (3, "reminder", 0),
        (4, "escalation", 1),
        (6, "reminder", 0),
    ]


def test_latest_records_skip_any_number_of_unknown_city_rows(spark):
    history_df = readings(spark, {}, {}, {}, *[{"city_id": 9, "ts": at(hours=1)}] * 100)
    assert values(
        get_latest_readings(history_df, cities(spark, {}), count=2),
        "record_id",
        "place",
    ) == [(2, 2), (3, 1)]
    assert values(
        build_alert_banner(
            get_latest_alerts(alerts(spark, {"city_id": 9}), cities(spark, {}))
        ),
        "all_clear",
    ) == [True]
