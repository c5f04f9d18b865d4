"""Spatial interpolation of current pollution levels."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.sphere import EARTH_RADIUS_KM, distance_km
from hazeline.geo import NEIGHBOURHOOD_KM
from hazeline.operators.latest import latest_per_city
from hazeline.operators.resample import filter_valid_readings
from hazeline.operators.spatial import get_city_positions

LONGITUDE_GRID_STEPS = 3600


def interpolate_grid(
    readings: DataFrame, cities: DataFrame, radius_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """Interpolate the cities' latest PM2.5 readings onto a 0.1-degree grid using inverse squared distance weighting.

    Each location is exploded into its nearby grid points, which avoids building the full grid or self-joining cities.
    """
    locations = (
        latest_per_city(filter_valid_readings(readings, "pm25"), "pm25")
        .join(get_city_positions(cities), "city_id")
        .groupBy(
            F.col("at.lat").cast("double").alias("lat"),
            F.col("at.lon").cast("double").alias("lon"),
        )
        .agg(F.count("*").alias("cities"), F.sum("pm25").cast("double").alias("total"))
    )
    lat, lon = F.col("lat"), F.col("lon")
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    lon_delta = F.degrees(F.asin(math.sin(angular_radius) / F.cos(F.radians(lat))))
    lat_indices = F.sequence(
        F.floor((lat - lat_delta) * 10), F.ceil((lat + lat_delta) * 10)
    )
    all_lon_indices = F.sequence(F.lit(0), F.lit(LONGITUDE_GRID_STEPS - 1))
    lon_indices = F.when(
        F.abs(lat) + lat_delta >= 90 - 1e-9, all_lon_indices
    ).otherwise(
        F.sequence(F.floor((lon - lon_delta) * 10), F.ceil((lon + lon_delta) * 10))
    )
    grid_point = F.struct(
        (F.col("row") / 10).alias("lat"), (F.col("column") / 10).alias("lon")
    )
    wrapped_lon_index = (
        F.pmod(F.col("column") + LONGITUDE_GRID_STEPS // 2, LONGITUDE_GRID_STEPS)
        - LONGITUDE_GRID_STEPS // 2
    )
    weight = F.greatest("km", F.lit(1.0)) ** -2
    return (
        locations.withColumn("row", F.explode(lat_indices))
        .filter(F.abs("row") <= 900)
        .withColumn("column", F.explode(lon_indices))
        .withColumn("km", distance_km(F.struct(lat, lon), grid_point))
        .filter(F.col("km") <= radius_km)
        .groupBy(
            F.col("row").cast("int").alias("lat_tenths"),
            wrapped_lon_index.cast("int").alias("lon_tenths"),
        )
        .agg(
            F.sum("cities").alias("sources"),
            (F.sum(weight * F.col("total")) / F.sum(weight * F.col("cities"))).alias(
                "pm25_estimate"
            ),
        )
    )
