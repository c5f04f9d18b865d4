"""Spatial neighbour searches that scale to dense clusters of cities.

A grid join is quadratic in the number of cities in a cluster. Instead, cities are sorted along a space-filling
curve and packed into a tree of bounding boxes with a fan-out of 16. Each box holds the same number of cities
regardless of density, and a search is a few joins that expand only the boxes it cannot accept or prune entirely.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    chord_km,
    cube_id,
    distance_km,
    has_valid_coordinates,
    position,
    z_order,
)
from hazeline.operators.joins import lookup_join
from hazeline.operators.layout import repartition_per_core
from hazeline.operators.ranking import with_row_number
from hazeline.operators.skew import max_group_rows
from hazeline.sources.workspace import materialize

BITS_PER_LEVEL = 4

# Rounding tolerance for bounding-box checks; the final distance check on each pair is exact.
_TOLERANCE_KM = 1e-6
_CELLS_PER_CHUNK = 500_000

Reducer = Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame]


def get_city_positions(cities: DataFrame) -> DataFrame:
    """Return the ``city_id`` and position (``at``) of each city with valid coordinates."""
    return cities.where(has_valid_coordinates()).select(
        "city_id", position().alias("at")
    )


def join_within_radius(
    points: DataFrame, sparse_targets: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point to all targets within ``radius_km``, adding the ``other`` struct and ``distance_km``.

    This is a plain grid join, so the number of targets in any one neighbourhood must be bounded.
    """
    max_chord = chord_km(radius_km) + _TOLERANCE_KM
    x, y, z = (F.col(f"at.{axis}") for axis in AXES)
    corners = (
        cube_id(x + dx, y + dy, z + dz, 2 * max_chord)
        for dx, dy, dz in product((-max_chord, max_chord), repeat=3)
    )
    targets = sparse_targets.select(
        F.struct("*").alias("other"),
        F.explode(F.array_distinct(F.array(*corners))).alias("cube"),
    )
    return (
        lookup_join(
            points.withColumn("cube", cube_id(x, y, z, 2 * max_chord)),
            targets,
            ["cube"],
            "city_id",
        )
        .withColumn("distance_km", distance_km(F.col("at"), F.col("other.at")))
        .where(F.col("distance_km") <= radius_km)
        .drop("cube")
    )


def find_nearest_neighbours(
    origins: DataFrame, targets: DataFrame, k: int, max_km: float = float("inf")
) -> DataFrame:
    """Return each origin's ``k`` nearest targets, excluding itself. ``place`` ranks them by distance, then id."""
    # Among targets with identical coordinates, only the k + 1 lowest ids can appear in a result.
    colocated_rank = F.row_number().over(
        Window.partitionBy("at.lat", "at.lon").orderBy("city_id")
    )
    index = SpatialIndex(
        targets.withColumn("on_spot", colocated_rank)
        .where(F.col("on_spot") <= k + 1)
        .drop("on_spot")
    )

    frontier = repartition_per_core(
        origins.select("city_id", "at", F.lit(chord_km(max_km)).alias("bound")),
        "city_id",
    )
    for level in range(index.height, 0, -1):
        # A box with more than k targets bounds the search radius by the distance to its farthest corner.
        upper_bound = F.when(F.col("size") > k, _max_distance_to_box(F.col("at")))
        frontier = (
            index.open(frontier, level, "city_id")
            .where(_min_distance_to_box(F.col("at")) <= F.col("bound"))
            .withColumn(
                "bound",
                F.least(
                    "bound", F.min(upper_bound).over(Window.partitionBy("city_id"))
                ),
            )
            .where(_min_distance_to_box(F.col("at")) <= F.col("bound"))
            .select("city_id", "at", "bound", F.col("box").alias("parent"))
        )

    leaf_points = index.points.select(
        _parent_box("slot").alias("parent"),
        F.col("city_id").alias("neighbour_id"),
        F.col("at").alias("there"),
    )
    distance_rank = F.row_number().over(
        Window.partitionBy("city_id").orderBy("distance_km", "neighbour_id")
    )
    return (
        lookup_join(frontier, leaf_points, ["parent"], "city_id")
        .where(
            _euclidean_norm(
                F.col(f"at.{axis}") - F.col(f"there.{axis}") for axis in AXES
            )
            - _TOLERANCE_KM
            <= F.col("bound")
        )
        .select(
            "city_id",
            "neighbour_id",
            distance_km(F.col("at"), F.col("there")).alias("distance_km"),
        )
        .where(
            (F.col("city_id") != F.col("neighbour_id"))
            & (F.col("distance_km") <= max_km)
        )
        .withColumn("place", distance_rank)
        .where(F.col("place") <= k)
    )


class SpatialIndex:
    """Bounding-box tree of cities. Right-shifting a city's Z-order rank (``slot``) gives its box id at each level."""

    def __init__(self, points: DataFrame):
        ordered = with_row_number(
            points.withColumn("curve", z_order(F.col("at"))),
            ["curve", "city_id"],
            "slot",
        )
        self.points = ordered.select("city_id", "at", (F.col("slot") - 1).alias("slot"))
        self._size = self.points.count()
        slot_bits = self._size.bit_length()
        self.height = max(1, (slot_bits - 1) // BITS_PER_LEVEL)
        self._tile = F.shiftright("slot", min(max(slot_bits // 2 + 2, 8), 12))
        min_corner, max_corner = (
            F.struct(*(agg_fn(f"at.{axis}").alias(axis) for axis in AXES))
            for agg_fn in (F.min, F.max)
        )
        self._boxes = materialize(
            self._on_levels(self.points, 1)
            .groupBy("level", "box")
            .agg(
                F.count("*").alias("size"),
                min_corner.alias("low"),
                max_corner.alias("high"),
            )
        )

    def open(self, frontier: DataFrame, level: int, salt_col: str) -> DataFrame:
        """Expand each search row to the boxes at ``level`` under its ``parent``, or to all boxes at the top level."""
        boxes = self._boxes.where(F.col("level") == level)
        if level < self.height:
            return lookup_join(
                frontier,
                boxes.withColumn("parent", _parent_box("box")),
                ["parent"],
                salt_col,
            )
        return lookup_join(
            frontier.withColumn("box", _explode_child_boxes(F.lit(0))),
            boxes,
            ["box"],
            salt_col,
        )

    def reduce_neighbours(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        radius_km: float,
        reducer: Reducer,
        schema: str,
    ) -> DataFrame:
        """For each row, aggregate the integer ``value`` of other cities in the same group within ``radius_km``.

        ``df`` has one row per ``city_id`` and ``group_cols``. ``reducer(origins, values, counts)`` receives a chunk
        of those rows, a sorted array of values, and a matrix of neighbour counts by row and value.

        Work is partitioned into tiles of 256 to 4,096 cities, growing with the city count. A box that crosses no
        search boundary in a tile is passed to it as a histogram. Neighbour sets too large for one call are split into
        value ranges. The reducer then sees each row once per range, with ``below`` and ``above`` counting the
        neighbours in lower and higher ranges.
        """
        indexed = df.join(self.points, "city_id")
        origins = indexed.select(
            self._tile.alias("tile"),
            *group_cols,
            "city_id",
            "value",
            *_axis_columns("at"),
        )
        histograms = (
            self._on_levels(indexed, 0)
            .groupBy("level", "box", *group_cols, "value")
            .count()
        )
        candidates = (
            self._cover(radius_km)
            .join(histograms, ["level", "box"])
            .select("tile", *group_cols, "value", "count", *AXES)
        )
        keys = ["tile", *group_cols]
        max_chord = chord_km(radius_km)
        origins = origins.withColumns({"below": F.lit(0), "above": F.lit(0)})
        if self._size > max_group_rows(df):
            origins, candidates = _assign_value_ranges(
                origins, candidates, keys, max_chord
            )
            keys.append("range")
        return _reduce_tiles(origins, candidates, keys, max_chord, reducer, schema)

    def _cover(self, radius_km: float) -> DataFrame:
        """Return disjoint boxes covering each tile's neighbours, each with the position of one representative city.

        No box crosses the search boundary of any city in the tile, so one distance check applies to the whole box.
        """
        max_chord = chord_km(radius_km)
        centre = F.struct(
            *(
                ((F.min(f"at.{axis}") + F.max(f"at.{axis}")) / 2).alias(axis)
                for axis in AXES
            )
        )
        bounding_sphere = F.struct(
            centre.alias("middle"),
            (
                _euclidean_norm(
                    F.max(axis) - F.min(axis) for axis in _axis_columns("at")
                )
                / 2
            ).alias("extent"),
            F.collect_list(F.struct(*_axis_columns("at"))).alias("cities"),
        )
        frontier = (
            repartition_per_core(self.points.withColumn("tile", self._tile), "tile")
            .groupBy("tile", _parent_box("slot"))
            .agg(bounding_sphere.alias("bunch"))
            .groupBy("tile")
            .agg(F.collect_list("bunch").alias("bunches"))
        )

        def any_city_matches(predicate: Callable[[Column, Column], Column]) -> Column:
            """Test the tile's cities, pre-filtering on each bounding sphere with its radius as the margin."""
            return F.exists(
                "bunches",
                lambda b: predicate(b.middle, b.extent)
                & F.exists(b.cities, lambda city: predicate(city, F.lit(0))),
            )

        in_range = any_city_matches(
            lambda point, margin: _min_distance_to_box(point) <= max_chord + margin
        )
        crosses_boundary = any_city_matches(
            lambda point, margin: (_min_distance_to_box(point) <= max_chord + margin)
            & (_max_distance_to_box(point) > max_chord - margin)
        )

        level_covers = []
        for level in range(self.height, 0, -1):
            expanded = self.open(frontier, level, "tile").where(in_range)
            level_covers.append(
                expanded.where(~crosses_boundary).select("tile", "level", "box")
            )
            frontier = expanded.where(crosses_boundary).select(
                "tile", "bunches", F.col("box").alias("parent")
            )
        level_covers.append(
            frontier.select(
                "tile",
                F.lit(0).alias("level"),
                _explode_child_boxes(F.col("parent")).alias("box"),
            )
        )

        first_slot = F.call_function(
            "shiftleft", F.col("box"), F.col("level") * BITS_PER_LEVEL
        )
        cover = reduce(DataFrame.unionByName, level_covers).withColumn(
            "slot", first_slot
        )
        return cover.join(self.points.select("slot", *_axis_columns("at")), "slot")

    def _on_levels(self, df: DataFrame, min_level: int) -> DataFrame:
        levels = df.withColumn(
            "level", F.explode(F.sequence(F.lit(min_level), F.lit(self.height)))
        )
        return levels.withColumn(
            "box",
            F.call_function(
                "shiftright", F.col("slot"), F.col("level") * BITS_PER_LEVEL
            ),
        )


def _reduce_tiles(
    origins: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    max_chord: float,
    reducer: Reducer,
    schema: str,
) -> DataFrame:
    def reduce_tile(
        origins_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if origins_pdf.empty:
            return pd.DataFrame()
        return pd.concat(
            reducer(*chunk)
            for chunk in _iter_neighbour_counts(origins_pdf, candidates_pdf, max_chord)
        )

    # Both sides share the same lineage; re-alias one to avoid ambiguous column references.
    tiles = origins.groupBy(*keys).cogroup(
        candidates.toDF(*candidates.columns).groupBy(*keys)
    )
    return tiles.applyInPandas(reduce_tile, schema)


def _assign_value_ranges(
    origins: DataFrame, candidates: DataFrame, keys: list[str], max_chord: float
) -> tuple[DataFrame, DataFrame]:
    """Add a ``range`` key to both sides. Ranges hold about ``max_group_rows`` candidates and never split a value."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy("value"))
    candidates = materialize(
        candidates.withColumn("range", F.floor((rank - 1) / max_group_rows(candidates)))
    )
    ranges = (
        candidates.groupBy(*keys)
        .agg(F.collect_set("range").alias("ranges"))
        .where("size(ranges) > 1")
    )
    single_range = origins.join(ranges, keys, "left_anti").withColumn(
        "range", F.lit(0).cast("bigint")
    )
    multi_range = (
        origins.join(ranges, keys)
        .withColumn("range", F.explode("ranges"))
        .drop("ranges")
    )

    def count_neighbours(
        pdf: pd.DataFrame, _: np.ndarray, counts: np.ndarray
    ) -> pd.DataFrame:
        return pdf.assign(within=counts.sum(axis=1))

    schema = f"{multi_range.schema.toDDL()}, within bigint"
    range_counts = _reduce_tiles(
        multi_range,
        candidates.join(ranges, keys, "left_semi"),
        [*keys, "range"],
        max_chord,
        count_neighbours,
        schema,
    )
    preceding = Window.partitionBy("city_id", *keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    windows = {
        "below": preceding.orderBy("range"),
        "above": preceding.orderBy(F.desc("range")),
    }
    cumulative_counts = range_counts.withColumns(
        {
            name: F.zeroifnull(F.sum("within").over(window))
            for name, window in windows.items()
        }
    )
    return single_range.unionByName(cumulative_counts.drop("within")), candidates


def _iter_neighbour_counts(
    origins: pd.DataFrame, candidates: pd.DataFrame, max_chord: float
) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Yield reducer arguments, processing ``origins`` in chunks to limit the size of the matrices."""
    candidates = candidates.sort_values("value")
    values, value_indices = np.unique(
        candidates["value"].to_numpy(), return_inverse=True
    )
    origin_xyz = origins[list(AXES)].to_numpy()
    candidate_xyz = candidates[list(AXES)].to_numpy()
    weights = candidates["count"].to_numpy()

    # In dense clusters most boxes are in range of every city in the tile, so count those only once.
    centre = origin_xyz.mean(axis=0)
    is_shared = (
        np.linalg.norm(candidate_xyz - centre, axis=1)
        + np.linalg.norm(origin_xyz - centre, axis=1).max()
        <= max_chord
    )
    shared_counts = np.bincount(
        value_indices[is_shared], weights[is_shared], len(values)
    ).astype(np.int64)
    candidate_xyz = candidate_xyz[~is_shared]
    weights = weights[~is_shared]
    boundary_indices, offsets = np.unique(value_indices[~is_shared], return_index=True)

    chunk_size = max(1, _CELLS_PER_CHUNK // max(len(candidate_xyz), len(values)))
    for start in range(0, len(origins), chunk_size):
        chunk = origins.iloc[start : start + chunk_size]
        in_range = (
            origin_xyz[start : start + chunk_size] @ candidate_xyz.T
            >= EARTH_RADIUS_KM**2 - max_chord**2 / 2
        )
        counts = np.tile(shared_counts, (len(chunk), 1))
        counts[:, boundary_indices] += np.add.reduceat(
            in_range * weights, offsets, axis=1
        )
        self_indices = np.searchsorted(values, chunk["value"]).clip(max=len(values) - 1)
        counts[np.arange(len(chunk)), self_indices] -= (
            values[self_indices] == chunk["value"].to_numpy()
        )
        yield chunk, values, counts


def _axis_columns(struct_col: str) -> list[str]:
    return [f"{struct_col}.{axis}" for axis in AXES]


def _parent_box(id_col: str) -> Column:
    return F.shiftright(id_col, BITS_PER_LEVEL)


def _explode_child_boxes(box: Column) -> Column:
    first_child = F.shiftleft(box.cast("bigint"), BITS_PER_LEVEL)
    return F.explode(F.sequence(first_child, first_child + (2**BITS_PER_LEVEL - 1)))


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def _min_distance_to_box(point: Column) -> Column:
    """Return a lower bound on the Euclidean distance from ``point`` to any point in the row's box."""
    gaps = (
        F.greatest(
            F.col(f"low.{a}") - point[a], point[a] - F.col(f"high.{a}"), F.lit(0.0)
        )
        for a in AXES
    )
    return _euclidean_norm(gaps) - _TOLERANCE_KM


def _max_distance_to_box(point: Column) -> Column:
    """Return an upper bound on the Euclidean distance from ``point`` to any point in the row's box."""
    spans = (
        F.greatest(point[a] - F.col(f"low.{a}"), F.col(f"high.{a}") - point[a])
        for a in AXES
    )
    return _euclidean_norm(spans) + _TOLERANCE_KM
