"""Tests that warehouse maintenance jobs are idempotent and safe to interrupt."""

from pathlib import Path

import pytest

from hazeline.functions.time import utc_day
from hazeline.ingest.messages import extract_city_readings
from hazeline.schema import ALERTS, CITIES, READINGS, STAR_SCHEMA_TABLES
from hazeline.sources.table import Batch, Table
from hazeline.sources.warehouse import ParquetWarehouse
from hazeline.warehouse import history, queries, setup
from hazeline.warehouse.cities import (
    correct_coordinates,
    get_id_map_table,
    merge_duplicates,
    seed,
)
from hazeline.warehouse.rollups import DailyRollup, Retention
from tests.comparison import assert_matches_definition, assert_same_table, run_sql
from tests.conftest import LARGE_INPUT_SETTINGS
from tests.rows import alerts, at, cities, messages, readings, values


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path))


def test_rejected_rows_accumulate_across_loads(spark, warehouse):
    for city_id in (1, 2, 1):
        setup.load(
            warehouse, CITIES, cities(spark, {"city_id": city_id, "city_name": None})
        )
    assert values(warehouse.side_table("dim_city_refused").read(), "city_id") == [1, 2]


@pytest.mark.parametrize(("city_id", "passes"), [(None, [2, 1]), (7, [3, 2])])
def test_load_rescans_input_only_for_writes(spark, warehouse, metered, city_id, passes):
    for expected_scans in passes:
        facts_df, rows_read = metered(
            readings(spark, {"city_id": None}, {"city_id": city_id})
        )
        setup.load(warehouse, READINGS, facts_df)
        assert rows_read.value == 2 * expected_scans


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_SETTINGS])
def test_incremental_load_validates_all_rows_and_inserts_only_new_keys(
    spark, warehouse, configure, settings
):
    configure(settings)
    warehouse.append(CITIES, cities(spark, {}))
    warehouse.append(
        ALERTS, alerts(spark, *({"alert_id": key} for key in (1, 2, 2, 3, 4)))
    )
    rejected_table = warehouse.side_table("fact_alerts_refused")
    setup.load(warehouse, ALERTS, alerts(spark))
    assert rejected_table.read().isEmpty()
    incoming_df = alerts(
        spark,
        {"alert_id": 1, "pollutant": "no2"},
        {"alert_id": 3, "pollutant": "x" * 21},
        {"alert_id": 5, "city_id": None, "pollutant": None, "alert_level": ""},
        {"alert_id": 6, "city_id": 7},
        *({"alert_id": key} for key in (None, None, 2, 2, 6)),
    )
    for _ in range(2):
        setup.load(warehouse, ALERTS, incoming_df)
    assert values(warehouse.read(ALERTS), "alert_id") == [1, 2, 2, 3, 4, 5]
    assert values(warehouse.read(ALERTS), "pollutant") == [*["pm25"] * 5, None]
    assert values(rejected_table.read(), "alert_id", "reasons") == [
        *[(None, "alert_id_missing")] * 2,
        *[(2, "alert_id_repeated")] * 2,
        (3, "pollutant_too_long"),
        (6, "alert_id_repeated"),
        (6, "alert_id_repeated,unknown_city"),
    ]


def test_duplicate_keys_in_target_cause_no_rejections_or_reinserts(spark, warehouse):
    warehouse.append(
        CITIES,
        cities(spark, *({"city_id": key} for key in range(1, 10) for _ in range(key))),
    )
    for row_count in (9, 0):
        setup.load(warehouse, CITIES, cities(spark, *[{}] * row_count))
    assert (
        warehouse.read(CITIES).count() == 45
        and warehouse.side_table("dim_city_refused").read().isEmpty()
    )


def test_keys_are_cast_to_schema_type_and_loaded_once(spark, warehouse):
    cities_df = cities(spark, {"city_name": "01"}, {"city_name": "two"})
    for _ in range(2):
        setup.load(
            warehouse, CITIES, cities_df.withColumn("city_id", cities_df.city_name)
        )
    assert values(warehouse.read(CITIES), "city_id") == [1]
    assert values(warehouse.side_table("dim_city_refused").read(), "reasons") == [
        "city_id_does_not_fit"
    ]


def test_init_warehouse_reports_schema_and_column_stats(spark, awkward):
    valid_cities_sql = "FROM dim_city WHERE length(city_name) <= 100 AND coalesce(length(country), 0) <= 10"
    valid_city_predicate = (
        f"(city_id IS NULL OR city_id IN (SELECT city_id {valid_cities_sql}))"
    )
    valid_rows_sql = {
        CITIES: valid_cities_sql,
        READINGS: f"FROM fact_air_quality WHERE {valid_city_predicate}",
        ALERTS: f"FROM fact_alerts WHERE {valid_city_predicate} AND coalesce(length(pollutant), 0) <= 20",
    }
    expected = set()
    for spec in STAR_SCHEMA_TABLES:
        valid_rows = run_sql(valid_rows_sql[spec], awkward.folder)
        for ordinal, field in enumerate(spec.fields, 1):
            column_metadata = (
                spec.name,
                field.name,
                ordinal,
                field.type,
                field.required,
                field.max_length,
            )
            expected.add(
                (*column_metadata, len(valid_rows), valid_rows[field.name].null_count)
            )
    assert (
        set(map(tuple, queries.init_warehouse(spark, awkward.folder).collect()))
        == expected
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_seeding_inserts_each_new_city_once(warehouse, tables, request):
    dataset = request.getfixturevalue(tables)
    warehouse.append(CITIES, dataset.cities)
    rejected_table = warehouse.side_table("refused")
    outcomes_df = seed(warehouse, dataset.roster, rejected_table)
    assert_matches_definition(
        outcomes_df.drop("new_city_id"), "roster_outcomes", dataset.folder
    )
    assert values(rejected_table.read(), "line_id") == values(
        outcomes_df.filter("outcome = 'rejected'"), "line_id"
    )
    assert (
        seed(warehouse, dataset.roster, rejected_table)
        .filter("outcome in ('inserted', 'repeated')")
        .isEmpty()
    )
    new_ids = values(outcomes_df.filter("outcome = 'inserted'"), "new_city_id")
    assert values(warehouse.read(CITIES), "city_id") == values(
        dataset.cities, "city_id"
    ) + sorted(set(new_ids))


def test_correct_coordinates_is_idempotent(warehouse, awkward):
    warehouse.append(CITIES, awkward.cities)
    correct_coordinates(warehouse.table(CITIES), awkward.roster)
    first_result = warehouse.read(CITIES).toArrow()
    correct_coordinates(warehouse.table(CITIES), awkward.roster)
    assert_same_table(warehouse.read(CITIES).toArrow(), first_result)


def test_duplicate_cities_can_be_merged_in_place(spark, warehouse):
    warehouse.append(
        CITIES, cities(spark, {"city_name": "Twin"}, {"city_name": "Twin"})
    )
    warehouse.append(READINGS, readings(spark, {"city_id": 2}, {"city_id": 7}))
    warehouse.append(ALERTS, alerts(spark, {"city_id": 2}))
    for _ in range(2):
        merge_duplicates(warehouse, warehouse)
    assert values(get_id_map_table(warehouse).read(), "city_id", "kept_city_id") == [
        (1, 1),
        (2, 1),
    ]
    assert [values(warehouse.read(spec), "city_id") for spec in STAR_SCHEMA_TABLES] == [
        [1],
        [1, 7],
        [1],
    ]


def test_replayed_upsert_leaves_measures_unchanged(spark, tmp_path):
    target = Table(spark, str(tmp_path), utc_day())
    target.replace(
        history.keyed_facts(readings(spark, {"aqi": 1}, {"ts": at(days=-1), "aqi": 2}))
    )
    updates_df = extract_city_readings(
        messages(spark, {"aqi": 3}, {}, {"timestamp": at(days=1), "aqi": 4}),
        cities(spark, {}),
    )
    history.upsert_readings(target, updates_df)
    assert values(target.read(), "aqi", "outcome") == [
        (2, "untouched"),
        (None, "updated"),
        (4, "inserted"),
    ]
    history.upsert_readings(target, updates_df)
    assert values(target.read(), "aqi", "outcome") == [
        (2, "untouched"),
        (None, "resent"),
        (4, "resent"),
    ]


def test_drop_duplicate_readings_is_idempotent(awkward):
    deduplicated_df = history.drop_duplicate_readings(awkward.readings)
    assert_same_table(
        history.drop_duplicate_readings(deduplicated_df).toArrow(),
        deduplicated_df.toArrow(),
    )


def test_mirror_backfill_is_idempotent_with_many_duplicates(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(history, "_COPIES_PER_TASK", 10)
    primary_df = readings(spark, *[{"city_id": None}] * 36, {"aqi": 2})
    warehouse.append(READINGS, readings(spark, {"city_id": None}, {"aqi": 3}))
    assert values(
        history.backfill_mirror(primary_df, warehouse), "missing_rows", "surplus_rows"
    ) == [(35, 0), (1, 1)]
    assert values(
        history.backfill_mirror(primary_df, warehouse), "missing_rows", "surplus_rows"
    ) == [(0, 0), (0, 1)]
    *added_ids, first_id, second_id = values(warehouse.read(READINGS), "record_id")
    assert (
        (first_id, second_id) == (1, 2)
        and len(added_ids) == len(set(added_ids)) == 36
        and max(added_ids) < 0
    )


def test_rollup_ignores_replayed_batch(spark, tmp_path):
    for batch_name, value in (
        ("history", 10),
        ("monday", 20),
        ("tuesday", 60),
        ("monday", 20),
    ):
        DailyRollup(spark, str(tmp_path)).add(
            readings(spark, {"pm25": value}), Batch(batch_name)
        )
    assert values(
        DailyRollup(spark, str(tmp_path)).read(), "readings", "pm25_mean"
    ) == [(3, 30)]


def test_retention_resumes_after_interruption_and_archives_late_readings(
    spark, warehouse
):
    warehouse.append(
        READINGS, readings(spark, {"pm25": 10}, {"ts": at(days=7), "pm25": 1})
    )
    Retention(warehouse).archive_expired()
    warehouse.append(READINGS, readings(spark, {"record_id": 3, "pm25": 30}))
    for _ in range(2):
        Retention(warehouse).expire()
    totals_df = Retention(warehouse).daily_totals()
    assert values(totals_df, "tier", "stored_rows", "readings", "pm25_sum") == [
        ("archive", 1, 2, 40),
        ("live", 1, 1, 1),
    ]
    assert not list(Path(warehouse.path, READINGS.name).glob("*/part=2024-03-04"))
