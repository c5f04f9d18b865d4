"""Tests for the shuffle and scan cost of joining alerts to their readings."""

import pytest

from hazeline.functions.time import utc_day
from hazeline.sources.table import Batch, Table
from hazeline.streaming import state
from hazeline.streaming.alerts import AlertContext
from tests.rows import alerts, at, readings, values


def critical(spark, *rows):
    return alerts(spark, *({"alert_level": "CRITICAL", **row} for row in rows))


def test_readings_without_alerts_are_excluded_from_shuffle_joins(
    spark, tmp_path, as_if_large, monkeypatch
):
    readings_df = readings(
        spark, *({"ts": at(minutes=minute)} for minute in range(300))
    )
    alerts_df = alerts(
        spark,
        *({"ts": at(minutes=minute), "alert_level": "CRITICAL"} for minute in (5, 9))
    )
    view = AlertContext(spark, str(tmp_path))
    original_join = type(readings_df).join
    join_input_counts = []

    def join_spy(left, right, on, *how):
        if "_salt" in on:
            join_input_counts.extend([left.count(), right.count()])
        return original_join(left, right, on, *how)

    monkeypatch.setattr(type(readings_df), "join", join_spy)
    view.apply(
        view.combine(alerts_df.filter("alert_id = 1"), readings_df.limit(0)),
        Batch("stream", 0),
    )
    view.apply(
        view.combine(alerts_df.filter("alert_id = 2"), readings_df), Batch("stream", 1)
    )
    assert values(view.read(), "alert_id", "record_id") == [(1, 6), (2, 10)]
    assert max(join_input_counts) < 10


def test_batch_is_scanned_once_for_readings_and_once_for_alerts(
    spark, tmp_path, metered
):
    view = AlertContext(spark, str(tmp_path))
    view.apply(view.combine(critical(spark, {}), readings(spark)), Batch("stream", 0))
    batch_df, rows_read = metered(
        view.combine(critical(spark, {"alert_id": 2}), readings(spark, {}))
    )
    view.apply(batch_df, Batch("stream", 1))
    assert values(view.read(), "alert_id", "record_id") == [(1, 1), (2, 1)]
    assert rows_read.value == 2 * 2


def test_add_and_read_scans_only_new_files_in_requested_partitions(spark, tmp_path):
    table = state.MergeOnReadTable(Table(spark, str(tmp_path), utc_day()))
    table.add(readings(spark, {"record_id": 7}), Batch("stream", 0))
    batch_df = readings(spark, {}, {"ts": at(days=1)})
    partitions, result = table.add_and_read(
        batch_df, Batch("stream", 1), {"2024-03-03", "2024-03-04"}
    )
    assert (
        partitions == {"2024-03-04"}
        and values(result, "record_id") == [1]
        and len(result.inputFiles()) == 1
    )


@pytest.mark.parametrize("event", ["nothing", "merge", "stop"])
def test_late_and_edge_case_readings_join_stored_alerts_across_compaction_or_restart(
    spark, tmp_path, monkeypatch, event
):
    def simulate_crash(*_):
        raise InterruptedError

    if event == "merge":
        monkeypatch.setattr(state, "MERGE_EVERY", 3)
    view = AlertContext(spark, str(tmp_path))
    alerts_df = critical(
        spark,
        {},
        {"alert_id": 1},
        {"ts": at(days=1), "pollutant": None},
        {"ts": None},
        {"city_id": None},
    )
    view.apply(view.combine(alerts_df, readings(spark, {"aqi": 1})), Batch("stream", 0))
    late_readings_df = readings(
        spark,
        {"aqi": 2},
        {"ts": at(days=1)},
        {"ts": None},
        {"city_id": None},
        {"record_id": None},
    )
    batch_df = view.combine(critical(spark), late_readings_df)
    if event == "stop":
        monkeypatch.setattr(view._matches, "add", simulate_crash)
        with pytest.raises(InterruptedError):
            view.apply(batch_df, Batch("stream", 1))
        view = AlertContext(spark, str(tmp_path))
    view.apply(batch_df, Batch("stream", 1))
    view.apply(batch_df.limit(0), Batch("stream", 2))
    assert values(view.read(), "alert_id", "record_id", "aqi") == [
        (1, 1, 2),
        (3, 2, None),
        (4, None, None),
    ]
