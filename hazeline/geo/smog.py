"""Detect smog events across cities and days."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.measures import mean_exceeds
from hazeline.functions.sphere import has_valid_coordinates, patch_id, position
from hazeline.functions.time import DAY, time_bucket
from hazeline.geo import NEIGHBOURHOOD_KM
from hazeline.operators.graph import connected_components
from hazeline.operators.joins import lookup_join
from hazeline.operators.resample import filter_valid_readings
from hazeline.operators.spatial import SpatialIndex, get_city_positions
from hazeline.schema import POLLUTANT_LIMITS
from hazeline.sources.workspace import materialize

# Exceeds the number of days in years 1 to 9999, so node IDs cannot collide across grid cells.
_DAYS_PER_PATCH = 1 << 22


def find_smog_events(
    readings: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOURHOOD_KM,
    threshold: int = POLLUTANT_LIMITS["pm25"],
) -> DataFrame:
    """Find each city's days with mean PM2.5 above ``threshold`` and assign them to smog events.

    An event is a connected component linking neighbouring cities on the same day and consecutive days in one city.
    All cities in a grid cell (patch) are neighbours, so the graph has one node per cell and day rather than per city,
    and even a dense cluster adds only a few edges.
    """
    cell_id = F.when(has_valid_coordinates(), patch_id(position(), radius_km))
    city_window = Window.partitionBy("city_id").orderBy("day")
    smog_days = materialize(
        filter_valid_readings(readings, "pm25")
        .groupBy("city_id", time_bucket("ts", DAY).cast("int").alias("day"))
        .agg(mean_exceeds("pm25", threshold).alias("smog"))
        .where("smog")
        .withColumn("streak", F.col("day") - F.row_number().over(city_window))
        .withColumn("goes_on", F.lead("day").over(city_window) == F.col("day") + 1)
        .join(cities.select("city_id", cell_id.alias("patch")), "city_id")
        .withColumn("node", F.col("patch") * _DAYS_PER_PATCH + F.col("day"))
    )
    geolocated_days = smog_days.where("node is not null").withColumnRenamed(
        "node", "value"
    )
    spatial_edges = SpatialIndex(get_city_positions(cities)).reduce_neighbours(
        geolocated_days, ["day"], radius_km, _neighbour_edges, "a long, b long"
    )
    temporal_edges = geolocated_days.where("goes_on").select(
        F.col("value").alias("a"), (F.col("value") + 1).alias("b")
    )
    components = connected_components(spatial_edges.unionByName(temporal_edges))

    # A city without valid coordinates has no neighbours, so each run of consecutive days is a separate event.
    missing_position = F.col("node").isNull()
    event_key = F.struct(
        F.when(missing_position, F.col("city_id")),
        F.coalesce("component", "node", "streak"),
    )
    event_days = lookup_join(
        smog_days, components, ["node"], "city_id", "left", salts=1
    )
    event_days = event_days.select("city_id", "day", event_key.alias("event"))
    event_stats = event_days.groupBy("event").agg(
        F.date_from_unix_date(F.min("day")).alias("event_start"),
        F.min_by("city_id", F.struct("day", "city_id")).alias("event_city_id"),
        F.date_from_unix_date(F.max("day")).alias("event_end"),
        F.count_distinct("city_id").alias("event_cities"),
        F.count("*").alias("event_size"),
    )
    enriched = lookup_join(event_days, materialize(event_stats), ["event"], "city_id")
    return enriched.select(
        "city_id",
        F.date_from_unix_date("day").alias("utc_day"),
        *event_stats.columns[1:]
    )


def _neighbour_edges(
    own: pd.DataFrame, nodes: np.ndarray, counts: np.ndarray
) -> pd.DataFrame:
    """Return the distinct edges between nodes that contain neighbouring cities."""
    row_indices, col_indices = counts.nonzero()
    edges = pd.DataFrame(
        {"a": own["value"].to_numpy()[row_indices], "b": nodes[col_indices]}
    )
    return edges[edges["a"] < edges["b"]].drop_duplicates()
