"""Neighbour searches on densely clustered cities, checked against an all-pairs reference."""

import random

import pyarrow.parquet as pq
import pytest

from hazeline.definitions import definition
from hazeline.geo import queries
from hazeline.geo.polling import select_polling_cities
from hazeline.operators.skew import GROUP_ROWS_SETTING
from hazeline.schema import CITIES, READINGS
from hazeline.sources.dataset import Dataset
from tests.comparison import assert_matches_definition, assert_same_table, run_sql
from tests.rows import arrow_table, at


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Build a dataset of co-located, clustered, antimeridian-spanning, chained and randomly scattered cities."""
    rng = random.Random(3)
    coordinates = [
        *[(40.0, 10.0)] * 300,
        *((rng.gauss(40.2, 0.005), rng.gauss(10.1, 0.005)) for _ in range(400)),
        *(
            (rng.uniform(0, 0.6), rng.choice([-1, 1]) * rng.uniform(179.7, 180))
            for _ in range(300)
        ),
        *((-30 + 0.2 * step, 50.0) for step in range(100)),
        *((rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)),
    ]
    rng.shuffle(coordinates)
    reading_rows = [
        {"city_id": city_id, "ts": at(days=day), "pm25": rng.randrange(100)}
        for city_id in range(1, len(coordinates) + 1)
        for day in (0, 1, 3)
        if rng.random() < 0.7
    ]
    data_dir = tmp_path_factory.mktemp("crowded")
    city_rows = [
        {"city_name": "City", "latitude": lat, "longitude": lon}
        for lat, lon in coordinates
    ]
    pq.write_table(arrow_table(CITIES, city_rows), data_dir / "dim_city.parquet")
    pq.write_table(
        arrow_table(READINGS, reading_rows), data_dir / "fact_air_quality.parquet"
    )
    return Dataset(spark, str(data_dir))


@pytest.mark.parametrize(
    "name", ["nearest_reporting_cities", "local_hotspots", "regional_smog_events"]
)
def test_neighbour_searches_match_definition_on_dense_data(spark, crowded, name):
    assert_matches_definition(
        getattr(queries, name)(spark, crowded.folder), name, crowded.folder
    )


@pytest.mark.parametrize("name", ["local_hotspots", "regional_smog_events"])
def test_large_neighbourhoods_are_split_into_value_ranges(
    spark, crowded, configure, name
):
    configure({GROUP_ROWS_SETTING: "60"})
    assert_matches_definition(
        getattr(queries, name)(spark, crowded.folder), name, crowded.folder
    )


@pytest.mark.parametrize("tables", ["crowded", "awkward"])
def test_polling_set_covers_all_cities_without_redundancy(spark, tables, request):
    dataset = request.getfixturevalue(tables)
    result = {
        row.city_id: row
        for row in queries.reduced_polling_set(spark, dataset.folder).collect()
    }
    neighbours = {
        city_id: []
        for city_id in run_sql(definition("located_cities"), dataset.folder)[
            "city_id"
        ].to_pylist()
    }
    for pair in run_sql(
        f"FROM ({definition('city_distances')}) WHERE distance_km <= 25", dataset.folder
    ).to_pylist():
        neighbours[pair["city_id"]].append((pair["distance_km"], pair["neighbour_id"]))

    assert result.keys() == neighbours.keys()
    for city_id, row in result.items():
        polled_neighbours = [
            (km, other_id)
            for km, other_id in neighbours[city_id]
            if result[other_id].polled
        ]
        assert row.neighbours == len(neighbours[city_id])
        assert row.polled == (not polled_neighbours)
        assert (row.distance_km, row.served_by) == pytest.approx(
            min(polled_neighbours, default=(0, city_id))
        )


def test_polling_set_is_independent_of_partitioning(awkward):
    assert_same_table(
        select_polling_cities(awkward.cities.repartition(5)).toArrow(),
        select_polling_cities(awkward.cities).toArrow(),
    )
