"""Tests for streaming ingest output, failure handling and restart recovery."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hazeline.plans import drills
from hazeline.plans.drills import stop_between_writes, create_unwritable_warehouse
from hazeline.plans.pipeline import get_city_status
from hazeline.plans.queries import ingest_restart
from hazeline.schema import ALERTS, CITIES, QUARANTINE, READINGS
from hazeline.sources.topic import FolderTopic
from hazeline.sources.warehouse import ParquetWarehouse
from hazeline.streaming import queries
from hazeline.streaming.ingest import Ingest
from hazeline.warehouse import quarantine
from hazeline.warehouse.history import backfill_mirror
from tests.comparison import assert_matches_definition
from tests.rows import at, cities, messages, readings, values

HIGH_POLLUTION = {"pm25": 80, "aqi": 5}


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/topic")


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = ParquetWarehouse(spark, f"{tmp_path}/warehouse")
    warehouse.append(CITIES, cities(spark, {}))
    return warehouse


@pytest.fixture
def run(spark, topic, warehouse, tmp_path):
    return lambda **options: Ingest(
        spark, topic, warehouse, f"{tmp_path}/home", **options
    ).run()


def offsets(warehouse):
    return [
        values(warehouse.read(spec), "msg_offset")
        for spec in (READINGS, ALERTS, QUARANTINE)
    ]


@pytest.mark.parametrize(
    ("query", "key", "definition"),
    [
        (queries.ingest_reading_stream, "record_id", "ingested_facts"),
        (queries.ingest_alert_stream, "alert_id", "raised_alerts"),
    ],
)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_stored_rows_match_definition(spark, query, key, definition, tables, request):
    dataset = request.getfixturevalue(tables)
    stored_df = query(spark, dataset.folder)
    assert_matches_definition(stored_df.drop(key), definition, dataset.folder)
    assert stored_df.select(key).dropna().distinct().count() == stored_df.count()


def test_batch_replay_is_idempotent(spark, topic, warehouse, run, tmp_path):
    topic.append(messages(spark, HIGH_POLLUTION, HIGH_POLLUTION, b"ping"))
    assert stop_between_writes(topic, warehouse, f"{tmp_path}/home")
    assert offsets(warehouse) == [[1, 2], [], [3]]
    run()
    assert offsets(warehouse) == [[1, 2], [1, 1, 2, 2], [3]]


def test_city_added_before_replay_creates_no_orphan_alerts(
    spark, topic, warehouse, run, tmp_path
):
    topic.append(messages(spark, HIGH_POLLUTION, HIGH_POLLUTION | {"city_id": 2}))
    assert stop_between_writes(topic, warehouse, f"{tmp_path}/home")
    warehouse.append(CITIES, cities(spark, {"city_id": 2}))
    run()
    assert offsets(warehouse) == [[1], [1, 1], [2]]


def test_ids_continue_from_history_in_offset_order_with_extreme_offsets(
    spark, topic, warehouse, run
):
    warehouse.append(
        READINGS,
        readings(spark, {"record_id": 6, "aqi": 1}, {"record_id": 10, "aqi": 1}),
    )
    topic.append(messages(spark, HIGH_POLLUTION, first_offset=-5))
    run()
    assert values(get_city_status(warehouse), "aqi") == [5]
    topic.append(
        messages(spark, HIGH_POLLUTION, first_offset=17 * 10**17).union(
            messages(spark, HIGH_POLLUTION)
        )
    )
    run()
    assert values(warehouse.read(READINGS), "record_id", "msg_offset")[2:] == [
        (11, -5),
        (12, 1),
        (13, 17 * 10**17),
    ]
    assert len(set(values(warehouse.read(ALERTS), "alert_id"))) == 6


@pytest.mark.parametrize(
    ("ids", "new_id"),
    [((3, 8, 8), 9), ((4, 2, 3), 5), ((7, 1, None), 8), ((-4, None, -2), 1)],
)
def test_ids_continue_from_max_id_across_all_days(
    spark, topic, warehouse, run, ids, new_id
):
    history_df = readings(
        spark, *({"record_id": key, "ts": at(days=day)} for day, key in enumerate(ids))
    )
    warehouse.append(READINGS, history_df)
    topic.append(messages(spark, {}))
    run()
    assert values(warehouse.read(READINGS).filter("msg_offset = 1"), "record_id") == [
        new_id
    ]


def test_ingest_startup_pushes_down_id_filter_to_older_files(
    spark, topic, warehouse, tmp_path, monkeypatch, capsys
):
    def first_with_explain(df):
        df.explain("formatted")
        return df.head()

    history_df = readings(spark, *({"ts": at(days=day)} for day in range(3)))
    warehouse.append(READINGS, history_df)
    monkeypatch.setattr(type(history_df), "first", first_with_explain)
    Ingest(spark, topic, warehouse, f"{tmp_path}/home")
    assert "GreaterThanOrEqual(record_id,4)" in capsys.readouterr().out


def test_city_status_counts_duplicate_and_incomplete_readings(
    spark, topic, warehouse, run
):
    assert get_city_status(warehouse).isEmpty()
    warehouse.append(
        CITIES,
        cities(
            spark, *({"city_id": key, "city_name": None} for key in (2, 2, 3, None))
        ),
    )
    duplicates = [{"record_id": 9, "city_id": 2, "ts": at(hours=1)}] * 2
    edge_cases = (
        {"city_id": 2, "ts": None, "aqi": 1},
        {"city_id": None},
        {"city_id": 8},
        {"record_id": None, "aqi": 1},
    )
    warehouse.append(READINGS, readings(spark, *duplicates, *edge_cases))
    topic.append(messages(spark, HIGH_POLLUTION))
    run()
    status = values(
        get_city_status(warehouse),
        "city_id",
        "aqi_label",
        "pm25",
        "readings",
        "new_readings",
        "new_alerts",
    )
    assert status == [
        (1, "Very Poor", 80, 2, 1, 2),
        *[(2, "Unknown", None, 3, 0, 0)] * 2,
    ]


def test_restart_drill_stops_even_if_first_batch_has_no_facts(
    spark, tmp_path, monkeypatch
):
    def stop_spy(*args):
        stop_results.append(stop_between_writes(*args))
        return stop_results[-1]

    stop_results = []
    monkeypatch.setattr(drills, "stop_between_writes", stop_spy)
    cities(spark, {}).write.parquet(f"{tmp_path}/dim_city.parquet")
    messages(spark, b"ping", HIGH_POLLUTION, HIGH_POLLUTION).write.parquet(
        f"{tmp_path}/reading_messages.parquet"
    )
    assert values(ingest_restart(spark, str(tmp_path)), "facts", "alerts") == [(2, 4)]
    assert stop_results == [False, True]


def test_backlog_is_processed_in_bounded_batches(spark, warehouse, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic", batch_bytes=1)
    for offset in (1, 2):
        topic.append(messages(spark, {}, first_offset=offset).coalesce(1))
    Ingest(spark, topic, warehouse, f"{tmp_path}/home").run()
    assert len(warehouse.table(READINGS).live_folders()) == 2


def test_quarantine_replay_can_be_retried_after_failure_between_writes(
    spark, topic, warehouse, run, monkeypatch
):
    def inject_failure(*_):
        raise OSError("stopped")

    names = ["Elm", "Oak", "Oak", "Ash", "Ash"]
    topic.append(
        messages(
            spark,
            *(HIGH_POLLUTION | {"city_id": 2, "city_name": name} for name in names),
            b'{"city_id": 2}',
        )
    )
    run()
    quarantine.register_unknown_cities(warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(quarantine, "raise_alerts", inject_failure)
        quarantine.replay(warehouse)
    quarantine.register_unknown_cities(warehouse)
    quarantine.replay(warehouse)
    assert list(map(sorted, offsets(warehouse))) == [
        [1, 2, 3, 4, 5],
        sorted([1, 2, 3, 4, 5] * 2),
        [6],
    ]
    assert values(warehouse.read(CITIES), "city_name") == ["City 1", "Oak"]
    assert values(warehouse.read(QUARANTINE), "reasons") == ["bad_time"]


def test_skips_empty_writes(spark, topic, warehouse, run):
    def list_data_dirs(spec):
        return list(Path(warehouse.path, spec.name).glob("data=*"))

    run()
    assert not list_data_dirs(READINGS)
    topic.append(messages(spark, {"pm25": 35}))
    run()
    assert (
        list_data_dirs(READINGS)
        and not list_data_dirs(ALERTS)
        and not list_data_dirs(QUARANTINE)
    )


def test_from_latest_skips_backlog_only_on_first_start(spark, topic, warehouse, run):
    topic.append(messages(spark, {}, first_offset=50))
    run(from_latest=True)
    topic.append(messages(spark, {}, first_offset=7))
    run(from_latest=True)
    assert offsets(warehouse)[0] == [7]


def test_strict_mode_leaves_batch_uncommitted_until_error_is_fixed(
    spark, topic, warehouse, run
):
    topic.append(messages(spark, {}, {"city_id": 2}))
    with pytest.raises(StreamingQueryException, match="unknown_city"):
        run(strict=True)
    assert offsets(warehouse) == [[], [], []]
    warehouse.append(CITIES, cities(spark, {"city_id": 2}))
    run(strict=True)
    assert offsets(warehouse) == [[1, 2], [], []]


def test_thresholds_are_configurable_and_ids_continue_from_history(
    spark, topic, warehouse, run
):
    warehouse.append(READINGS, readings(spark, {"record_id": 900}))
    topic.append(messages(spark, HIGH_POLLUTION | {"o3": 121}, first_offset=0))
    run(limits={"o3": 60})
    assert values(warehouse.read(ALERTS), "pollutant", "threshold", "alert_level") == [
        ("o3", 60, "CRITICAL")
    ]
    assert values(warehouse.read(READINGS), "record_id") == [900, 901]


def test_primary_failure_aborts_run_before_mirror_writes(
    spark, topic, warehouse, run, tmp_path, monkeypatch
):
    def failing_append(*_):
        raise OSError("disk full")

    mirror = ParquetWarehouse(spark, f"{tmp_path}/mirror")
    topic.append(messages(spark, HIGH_POLLUTION))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(warehouse, "append", failing_append)
        run(mirrors={"mirror": mirror})
    assert offsets(mirror) == [[], [], []]
    run(mirrors={"mirror": mirror})
    assert offsets(mirror) == offsets(warehouse) == [[1], [1, 1], []]


def test_backfilled_mirror_accepts_later_batches_without_id_collisions(
    spark, topic, warehouse, run, tmp_path
):
    mirror = ParquetWarehouse(spark, f"{tmp_path}/mirror")
    for offset, mirrors in ((1, {}), (2, {"mirror": mirror})):
        topic.append(messages(spark, HIGH_POLLUTION, first_offset=offset))
        run(mirrors=mirrors)
    for spec in (READINGS, ALERTS):
        backfill_mirror(warehouse.read(spec), mirror, spec)
    topic.append(messages(spark, HIGH_POLLUTION, first_offset=3))
    run(mirrors={"mirror": mirror})
    for spec in (READINGS, ALERTS):
        ids = values(mirror.read(spec), spec.key)
        assert len(set(ids)) == len(ids) == warehouse.read(spec).count()
