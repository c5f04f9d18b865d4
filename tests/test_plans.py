"""Tests for the physical plan properties that determine whether a job scales."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hazeline.alerts.rules import raise_alerts
from hazeline.dashboard import panels
from hazeline.ingest.messages import filter_valid_messages, validate_messages
from hazeline.ingest.responses import parse_polls, to_messages
from hazeline.operators.joins import with_city
from hazeline.operators.skew import deduplicate_readings_by_block
from hazeline.plans.pipeline import get_city_status
from hazeline.quality.faults import stuck_runs
from hazeline.reports.exposure import (
    compute_daily_peak_ozone,
    episodes,
    time_per_category,
)
from hazeline.reports.smoothing import fading_mean, trailing_day
from hazeline.schema import CITIES, READINGS
from hazeline.sources.dataset import Dataset
from hazeline.sources.warehouse import ParquetWarehouse
from tests.rows import at, cities, readings

SKEW_JOIN_SETTINGS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def flood(spark):
    """Return a skewed DataFrame in which every row has the same city and timestamp."""
    ids_df = spark.range(50_000, numPartitions=8)
    return ids_df.selectExpr(
        "id AS record_id",
        "1 + id div 1e6bd AS city_id",
        "timestamp_seconds(id div 1e6bd) AS ts",
    )


def max_partition_rows(df) -> int:
    return max(
        Counter(
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


def test_alerts_scan_and_parse_messages_once(sample, plan):
    plan_text = plan(
        raise_alerts(
            filter_valid_messages(validate_messages(sample.messages, sample.cities))
        )
    )
    assert plan_text.count("reading_messages.parquet") == 1
    # The second from_json only re-parses messages that contain a non-finite value.
    assert (
        plan_text.count("from_json(") == 2
        and plan_text.count("Infinity)) THEN from_json(") == 1
    )
    assert "BroadcastHashJoin" in plan_text and "Python" not in plan_text


def test_response_and_first_entry_are_each_parsed_once(sample, plan):
    assert (
        plan(to_messages(parse_polls(sample.responses, sample.cities))).count(
            "from_json("
        )
        == 2
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(sample, plan):
    plan_text = plan(compute_daily_peak_ozone(sample.readings))
    assert "GreaterThanOrEqual(o3,0.00)" in plan_text
    assert (
        "ReadSchema: struct<city_id:bigint,ts:timestamp,o3:decimal(8,2)>" in plan_text
    )


def test_cards_partially_aggregate_before_single_shuffle(sample, plan):
    plan_text = plan(panels.cards(sample.readings, sample.cities))
    assert plan_text.count("hashpartitioning(") == 1
    assert plan_text.index("partial_max") < plan_text.index("hashpartitioning(")


def test_city_status_scans_and_shuffles_readings_once(spark, tmp_path, plan):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    warehouse.append(CITIES, cities(spark, {}))
    warehouse.append(READINGS, readings(spark, {}))
    plan_text = plan(get_city_status(warehouse))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_text) == [
        "record_id:bigint,city_id:bigint,ts:timestamp,pm25:decimal(8,2),aqi:int,msg_offset:bigint",
        "city_id:bigint,city_name:string",
    ]
    assert plan_text.count("hashpartitioning(") == 1


def test_latest_readings_avoid_global_sort(sample, plan):
    plan_text = plan(panels.get_latest_readings(sample.readings, sample.cities))
    assert "TakeOrderedAndProject" in plan_text and "partitioning(" not in plan_text


@pytest.mark.parametrize(
    "analysis", [stuck_runs, episodes, fading_mean, time_per_category, trailing_day]
)
def test_readings_are_scanned_and_shuffled_once(sample, analysis):
    result_df = analysis(sample.readings)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    *summary_shuffles, readings_shuffle = re.findall(
        r"[-+] Exchange hashpartitioning\((.*?)\)", final_plan
    )
    assert final_plan.count("FileScan") == 1 and len(summary_shuffles) <= 1
    assert not any(" ts#" in keys for keys in (*summary_shuffles, readings_shuffle))


def test_trend_does_not_materialize_readings(sample):
    input_files = {
        Path(file).name
        for file in panels.trend(sample.readings, sample.cities).inputFiles()
    }
    assert input_files == {"fact_air_quality.parquet", "dim_city.parquet"}


def test_day_filter_prunes_warehouse_partitions(spark, tmp_path, plan):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    warehouse.create()
    for days in ((0, 1), (1, 2)):
        warehouse.append(
            READINGS, readings(spark, *({"ts": at(days=day)} for day in days))
        )
    filtered_df = Dataset(spark, str(tmp_path), days=(at(days=1).date(),) * 2).readings
    assert filtered_df.count() == 2 and re.search(
        r"PartitionFilters: \[.*2024-03-05", plan(filtered_df)
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_readings_are_deduplicated_before_block_sort(flood):
    latest_df = deduplicate_readings_by_block(
        flood.withColumn("aqi", F.col("record_id")), "aqi"
    )
    assert [row.aqi for row in latest_df.collect()] == [49_999]


@pytest.mark.usefixtures("as_if_large")
def test_large_dimension_join_avoids_broadcast_and_splits_skewed_key(
    sample, flood, configure, plan
):
    configure(SKEW_JOIN_SETTINGS)
    joined_df = with_city(flood, sample.cities, "record_id", "city_name")
    assert max_partition_rows(joined_df) < 50_000 / 16
    assert "Broadcast" not in plan(joined_df)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_partition_is_split_when_results_are_joined_back(flood, configure):
    configure(SKEW_JOIN_SETTINGS)
    rolling_df = trailing_day(flood.withColumn("pm25", F.lit(1).cast("decimal(8,2)")))
    assert max_partition_rows(rolling_df) <= 50_000 / 8
