"""Tests for live views with late data, replayed batches and restarts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazeline.schema import CITIES
from hazeline.sources.table import Batch, Table
from hazeline.sources.warehouse import ParquetWarehouse
from hazeline.streaming import state
from hazeline.streaming.alerts import AlertContext, TopAlertSources
from hazeline.streaming.queries import approx_top_alert_sources
from hazeline.streaming.readings import (
    HealthAdvisories,
    HourlyMeans,
    LatestReadings,
    ReadingView,
    UniqueReadings,
)
from hazeline.streaming.spells import AlertIncidents, ReportingGaps
from tests.rows import alerts, at, cities, messages, readings, values


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    warehouse = ParquetWarehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    warehouse.append(CITIES, cities(spark, {}))
    return warehouse


@pytest.fixture
def deliver(spark, tmp_path):
    """Apply a batch twice, each time to a new view instance, to simulate a crash before the checkpoint."""

    def apply_with_replay(view_type, batch_number, batch_df, *args):
        for _ in range(2):
            view = view_type(spark, str(tmp_path), *args)
            view.apply(batch_df, Batch(view.name, batch_number))
        return view

    return apply_with_replay


def test_late_message_does_not_overwrite_latest_reading(spark, store, deliver):
    deliver(LatestReadings, 0, messages(spark, {"timestamp": at(hours=2)}), store)
    view = deliver(
        LatestReadings,
        1,
        messages(spark, {"timestamp": at(hours=1)}, first_offset=2),
        store,
    )
    assert values(view.read(), "msg_offset") == [1]


def test_hourly_means_aggregate_across_batches_and_store_late_messages_separately(
    spark, store, deliver
):
    deliver(
        HourlyMeans,
        0,
        messages(spark, {"pm25": 10}, {"timestamp": at(minutes=-61)}),
        store,
    )
    view = deliver(
        HourlyMeans,
        1,
        messages(spark, {"pm25": 20}, {"pm25": -1}, first_offset=3),
        store,
    )
    assert values(view.read(), "readings", "pm25_mean") == [(3, 15)]
    assert values(view.too_late.read(), "msg_offset") == [2]


def test_advisory_is_retracted_after_crash_between_table_writes(
    spark, store, deliver, monkeypatch
):
    view = deliver(HealthAdvisories, 0, messages(spark, {"aqi": 5}, {"aqi": 5}), store)
    assert values(view.read(), "period_start") == [at(hours=-2), at(hours=-1), at()]
    low_aqi_df = messages(spark, {"aqi": 1}, {"aqi": 1}, first_offset=3)
    with monkeypatch.context() as patch:
        patch.setattr(Table, "merge", lambda *_: None)
        view.apply(low_aqi_df, Batch(view.name, 1))
    assert deliver(HealthAdvisories, 1, low_aqi_df, store).read().isEmpty()


def test_resent_reading_is_deduplicated_after_restart(spark, store, deliver):
    deliver(UniqueReadings, 0, messages(spark, {"aqi": 1}), store)
    resent_df = messages(
        spark, {"timestamp": "2024-03-04T02:00:00+02:00", "aqi": 2}, first_offset=2
    )
    assert values(deliver(UniqueReadings, 1, resent_df, store).read(), "aqi") == [1]


def test_late_alert_merges_two_incidents_without_rewriting_other_days(
    spark, deliver, tmp_path
):
    deliver(
        AlertIncidents,
        0,
        alerts(spark, *({"ts": at(hours=hour)} for hour in (23, 26, 100, 200))),
    )
    folders_before = Table(spark, f"{tmp_path}/incidents").live_folders()
    view = deliver(
        AlertIncidents, 1, alerts(spark, {"ts": at(hours=24.5), "pollutant": "no2"})
    )
    assert values(view.read(), "ended", "alerts", "pollutants")[0] == (
        at(hours=26),
        3,
        2,
    )
    assert (
        len(
            set(folders_before)
            & set(Table(spark, f"{tmp_path}/incidents").live_folders())
        )
        == 2
    )


def test_late_reading_splits_gap_and_newer_reading_from_other_city_opens_gap(
    spark, deliver
):
    deliver(ReportingGaps, 0, readings(spark, {}, {"ts": at(days=3)}))
    view = deliver(
        ReportingGaps,
        1,
        readings(spark, {"ts": at(days=1)}, {"city_id": 2, "ts": at(days=4)}),
    )
    assert values(view.read(), "last_seen", "resumed_at", "silent_seconds") == [
        (at(), at(days=1), 86400),
        (at(days=1), at(days=3), 172800),
        (at(days=3), None, 86400),
    ]


@pytest.mark.parametrize(
    "view_type",
    [AlertIncidents, ReportingGaps, HourlyMeans, HealthAdvisories, UniqueReadings],
)
def test_partitions_are_pruned_for_late_and_very_old_events(
    spark, store, tmp_path, monkeypatch, view_type
):
    def read_folders_spy(table, manifest, folders):
        scanned_partitions.update(
            (table.path, manifest.folders[folder]) for folder in folders
        )
        return read_folders(table, manifest, folders)

    def make_events(*timestamps):
        if is_reading_view:
            messages_df = messages(
                spark, *({"timestamp": ts, "aqi": 5} for ts in timestamps * 2)
            )
            return messages_df.withColumn("broker_ts", F.timestamp_seconds(F.lit(0)))
        return alerts(spark, *({"ts": ts} for ts in timestamps))

    is_reading_view = issubclass(view_type, ReadingView)
    scanned_partitions = set()
    read_folders = Table.read_folders
    view = view_type(spark, str(tmp_path), *[store] * is_reading_view)
    view.apply(
        make_events(
            *(at(days=day, hours=hour) for day in range(20) for hour in (6, 18))
        ),
        Batch(view.name, 0),
    )
    monkeypatch.setattr(Table, "read_folders", read_folders_spy)
    view.apply(
        make_events(at(days=-19_786, hours=12), at(days=3, hours=12)),
        Batch(view.name, 1),
    )
    assert len(scanned_partitions) <= 5


def test_view_compacts_files_periodically(spark, store, deliver, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "MERGE_EVERY", 3)
    for batch_number, value in enumerate((10, 20, 60)):
        view = deliver(
            HourlyMeans,
            batch_number,
            messages(spark, {"pm25": value}, first_offset=batch_number),
            store,
        )
    assert values(view.read(), "readings", "pm25_mean") == [(3, 30)]
    assert Table(spark, f"{tmp_path}/hours").read().count() == 2


def test_alerts_join_readings_in_either_arrival_order(spark, deliver):
    def make_critical_alert(alert_id, hour):
        return alerts(
            spark,
            {"alert_id": alert_id, "ts": at(hours=hour), "alert_level": "CRITICAL"},
        )

    early_df = readings(
        spark,
        {"record_id": 5, "ts": at(hours=1), "aqi": 1},
        {"record_id": 6, "ts": at(hours=2)},
    )
    late_df = readings(
        spark,
        {"record_id": 9, "ts": at(hours=1)},
        {"record_id": 2, "ts": at(hours=2), "aqi": 1},
    )
    deliver(AlertContext, 0, AlertContext.combine(make_critical_alert(1, 1), early_df))
    view = deliver(
        AlertContext, 1, AlertContext.combine(make_critical_alert(2, 2), late_df)
    )
    assert values(view.read(), "record_id", "aqi") == [(9, None), (6, None)]


def test_top_sources_stay_within_error_bound_with_few_counters(spark, deliver):
    for batch_number in range(3):
        long_tail = [
            {"city_id": 100 * (batch_number + 1) + city}
            for city in range(40)
            for _ in range(1 + city % 3)
        ]
        view = deliver(
            TopAlertSources, batch_number, alerts(spark, *[{}] * 21, *long_tail), 10
        )
    [(city, estimate, total)] = values(
        view.read(share=0.2), "city_id", "estimated_alerts", "total_alerts"
    )
    assert (city, total) == (1, 300)
    assert 63 - total / 11 <= estimate < 63
    assert len(view.state.read().first().counters) <= 10


def test_top_sources_identify_heavy_hitters(spark, sample):
    exact_counts = Counter(
        values(
            sample.alerts.dropna(subset=["city_id", "pollutant"]),
            "city_id",
            "pollutant",
        )
    )
    result = approx_top_alert_sources(spark, sample.folder).collect()
    assert {
        source
        for source, count in exact_counts.items()
        if count >= 0.005 * exact_counts.total()
    } <= {row[:2] for row in result}
    for row in result:
        assert row.total_alerts == exact_counts.total()
        assert exact_counts[row[:2]] >= 0.004 * exact_counts.total()
        assert (
            abs(row.estimated_alerts - exact_counts[row[:2]])
            <= 0.001 * exact_counts.total()
        )
