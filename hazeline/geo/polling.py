"""Reduce provider requests by polling only one city per neighbourhood."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.sphere import patch_id
from hazeline.geo import NEIGHBOURHOOD_KM
from hazeline.operators.latest import first_per_key
from hazeline.operators.spatial import (
    SpatialIndex,
    get_city_positions,
    join_within_radius,
)
from hazeline.sources.workspace import materialize


def select_polling_cities(
    cities: DataFrame, radius_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """Select cities to poll that are more than ``radius_km`` apart and cover every city within that radius.

    Returns each city with its neighbour count and the nearest polled city as ``served_by``.
    """
    index = SpatialIndex(get_city_positions(cities))
    positions = index.points.drop("slot")
    candidates = join_within_radius(
        positions, _maximal_independent_set(positions, radius_km), radius_km
    )
    candidates = candidates.withColumn("served_by", F.col("other.city_id"))
    assignments = first_per_key(
        candidates, ["city_id"], ["distance_km", "served_by"], []
    )
    constant_values = positions.select("city_id", F.lit(0).alias("value"))
    counts = index.reduce_neighbours(
        constant_values,
        [],
        radius_km,
        _count_neighbours,
        "city_id long, neighbours long",
    )
    is_polled = (F.col("served_by") == F.col("city_id")).alias("polled")
    return counts.join(assignments, "city_id").select(
        "city_id", "neighbours", is_polled, "served_by", "distance_km"
    )


def _maximal_independent_set(positions: DataFrame, radius_km: float) -> DataFrame:
    """Select a maximal set of points more than ``radius_km`` apart, using Luby's algorithm with hashed priorities.

    At most one point per grid cell can be selected, so each iteration considers only the top-ranked point per cell.
    This keeps the candidates sparse regardless of input density.
    """
    remaining = positions.withColumns(
        {"priority": F.xxhash64("city_id"), "patch": patch_id(F.col("at"), radius_km)}
    )
    is_outranked = F.struct("other.priority", "other.city_id") < F.struct(
        "priority", "city_id"
    )
    selections = [positions.limit(0)]
    while not remaining.isEmpty():
        candidates = first_per_key(
            remaining, ["patch"], ["priority", "city_id"], ["at"]
        )
        outranked = join_within_radius(candidates, candidates, radius_km).where(
            is_outranked
        )
        selected = materialize(
            candidates.join(outranked, "city_id", "left_anti").select(
                *positions.columns
            )
        )
        selections.append(selected)
        remaining = materialize(
            remaining.join(
                join_within_radius(remaining, selected, radius_km),
                "city_id",
                "left_anti",
            )
        )
    return reduce(DataFrame.unionByName, selections)


def _count_neighbours(
    own: pd.DataFrame, _: np.ndarray, counts: np.ndarray
) -> pd.DataFrame:
    return own[["city_id"]].assign(neighbours=counts.sum(axis=1))
