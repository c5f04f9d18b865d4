"""Compare each city's readings with those of its neighbours."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.measures import from_hundredths, to_hundredths
from hazeline.functions.time import DAY, MICROS_PER_SECOND
from hazeline.geo import NEIGHBOURHOOD_KM
from hazeline.operators.latest import latest_per_city
from hazeline.operators.layout import repartition_per_core
from hazeline.operators.resample import (
    compute_daily_means,
    hourly_means,
    filter_valid_readings,
)
from hazeline.operators.spatial import (
    SpatialIndex,
    get_city_positions,
    find_nearest_neighbours,
)
from hazeline.sources.workspace import materialize

# Correlations within this tolerance are treated as tied.
_ROUNDING_TOLERANCE = 1e-13

# Pairs are correlated in batches. Their series are offset by a stride larger than any time range to avoid overlap.
_PAIRS_PER_BATCH = 128
_SERIES_STRIDE_HOURS = 1 << 32


def find_nearest_fresh_neighbours(
    readings: DataFrame, cities: DataFrame, k: int = 3, max_age_seconds: int = DAY
) -> DataFrame:
    """Find each city's ``k`` nearest neighbours with PM2.5 data within ``max_age_seconds`` of the latest reading."""
    latest_micros = readings.agg(F.unix_micros(F.max("ts"))).first()[0] or 0
    fresh_readings = filter_valid_readings(readings, "pm25").where(
        F.col("ts")
        >= F.timestamp_micros(
            F.lit(latest_micros - max_age_seconds * MICROS_PER_SECOND)
        )
    )
    reporting_cities = materialize(
        latest_per_city(fresh_readings, "pm25").join(
            get_city_positions(cities), "city_id"
        )
    )
    neighbour_values = reporting_cities.select(
        F.col("city_id").alias("neighbour_id"), F.col("pm25").alias("neighbour_pm25")
    )
    return (
        find_nearest_neighbours(
            get_city_positions(cities), reporting_cities.select("city_id", "at"), k
        )
        .join(neighbour_values, "neighbour_id")
        .select("city_id", "place", "neighbour_id", "distance_km", "neighbour_pm25")
    )


def find_hotspots(
    readings: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOURHOOD_KM,
    threshold_percent: int = 150,
    min_neighbours: int = 2,
) -> DataFrame:
    """Find days on which a city's mean PM2.5 exceeds ``threshold_percent`` of its neighbours' exact median."""
    daily_means = compute_daily_means(readings, "pm25").withColumn(
        "value", to_hundredths("level")
    )
    schema = (
        "city_id long, utc_day date, value long, neighbours long, twice_median long"
    )
    partial_medians = SpatialIndex(get_city_positions(cities)).reduce_neighbours(
        daily_means, ["utc_day"], radius_km, _partial_neighbour_medians, schema
    )
    medians = partial_medians.groupBy(*partial_medians.columns[:-1]).agg(
        F.sum("twice_median").alias("twice_median")
    )
    exceeds_threshold = F.col("value") * 200 > F.col("twice_median") * threshold_percent
    return medians.where(
        exceeds_threshold & (F.col("neighbours") >= min_neighbours)
    ).select(
        "city_id",
        "utc_day",
        from_hundredths("value").alias("pm25_level"),
        "neighbours",
        (F.col("twice_median").cast("decimal(10,0)") / 200)
        .cast("decimal(9,3)")
        .alias("neighbour_median"),
    )


def compute_lead_lag(
    readings: DataFrame,
    cities: DataFrame,
    k: int = 3,
    radius_km: float = NEIGHBOURHOOD_KM,
    max_lag: int = 6,
    min_hours: int = 48,
) -> DataFrame:
    """Find the lag in hours that maximizes PM2.5 correlation between each city and its ``k`` nearest neighbours.

    A positive lag means that the city leads. Each city's hourly means are collected into one array, bounded by the
    number of hours in the date range, so evaluating multiple lags causes no row explosion.
    """
    series = materialize(
        hourly_means(readings, "pm25")
        .groupBy("city_id")
        .agg(F.sort_array(F.collect_list(F.struct("hour", "mean"))).alias("series"))
        .select(
            "city_id",
            F.col("series.hour").alias("hours"),
            F.col("series.mean").alias("means"),
        )
    )
    positions = get_city_positions(cities).join(series, "city_id", "left_semi")
    pairs = (
        repartition_per_core(
            find_nearest_neighbours(positions, positions, k, radius_km), "city_id"
        )
        .join(series, "city_id")
        .join(series.toDF("neighbour_id", "their_hours", "their_means"), "neighbour_id")
    )
    lags = np.arange(-max_lag, max_lag + 1)

    def correlate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAIRS_PER_BATCH):
                yield _find_best_lags(
                    batch.slice(start, _PAIRS_PER_BATCH), lags, min_hours
                )

    schema = "city_id long, neighbour_id long, lag_hours int, correlation double, matched_hours long"
    return pairs.mapInArrow(correlate_batches, schema)


def _find_best_lags(
    pairs: pa.RecordBatch, lags: np.ndarray, min_hours: int
) -> pa.RecordBatch:
    """Return the lag with the highest correlation for each pair. Series are concatenated to vectorize matching."""
    pair_indices = np.arange(pairs.num_rows)

    def flatten_series(
        hours_col: str, means_col: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        group_ids = np.repeat(pair_indices, pairs[hours_col].value_lengths())
        return (
            group_ids,
            group_ids * _SERIES_STRIDE_HOURS + pairs[hours_col].flatten().to_numpy(),
            pairs[means_col].flatten().to_numpy(),
        )

    group_ids, hours, means = flatten_series("hours", "means")
    _, neighbour_hours, neighbour_means = flatten_series("their_hours", "their_means")
    correlations = np.empty((len(lags), len(pair_indices)))
    counts = np.empty((len(lags), len(pair_indices)), np.int64)
    for lag_index, lag in enumerate(lags):
        match_indices = np.searchsorted(neighbour_hours, hours + lag).clip(
            max=len(neighbour_hours) - 1
        )
        is_match = neighbour_hours[match_indices] == hours + lag
        counts[lag_index] = np.bincount(
            group_ids[is_match], minlength=len(pair_indices)
        )
        correlations[lag_index] = _grouped_correlations(
            group_ids[is_match],
            counts[lag_index],
            means[is_match],
            neighbour_means[match_indices[is_match]],
        )
    correlations[counts < min_hours] = -np.inf
    best_lag_indices = (
        correlations >= correlations.max(axis=0) - _ROUNDING_TOLERANCE
    ).argmax(axis=0)
    columns = {
        "city_id": pairs["city_id"],
        "neighbour_id": pairs["neighbour_id"],
        "lag_hours": lags[best_lag_indices].astype(np.int32),
        "correlation": correlations[best_lag_indices, pair_indices],
        "matched_hours": counts[best_lag_indices, pair_indices],
    }
    return pa.record_batch(columns).filter(np.isfinite(columns["correlation"]))


def _grouped_correlations(
    group_ids: np.ndarray, counts: np.ndarray, xs: np.ndarray, ys: np.ndarray
) -> np.ndarray:
    """Return each group's Pearson correlation, or ``-inf`` if a series is constant. ``group_ids`` must be sorted."""

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        return np.bincount(group_ids, values, len(counts))

    def subtract_group_mean(values: np.ndarray) -> np.ndarray:
        # Subtract each group's first value so that a constant series becomes exactly zero.
        shifted = values - values[(counts.cumsum() - counts)[group_ids]]
        return shifted - (sum_by_group(shifted) / counts.clip(1))[group_ids]

    xs = subtract_group_mean(xs)
    ys = subtract_group_mean(ys)
    denominator = np.sqrt(sum_by_group(xs * xs) * sum_by_group(ys * ys))
    return np.divide(
        sum_by_group(xs * ys),
        denominator,
        out=np.full(len(counts), -np.inf),
        where=denominator > 0,
    )


def _partial_neighbour_medians(
    own: pd.DataFrame, values: np.ndarray, counts: np.ndarray
) -> pd.DataFrame:
    """Count each row's neighbours and sum their two middle values, including only those present in ``values``."""
    count_below = own[["below"]].to_numpy()
    count_above = own[["above"]].to_numpy()
    cumulative_counts = count_below + counts.cumsum(axis=1)
    total = cumulative_counts[:, -1:] + count_above

    def get_value_at_rank(rank: np.ndarray) -> np.ndarray:
        rank_reached = cumulative_counts >= rank
        return values[rank_reached.argmax(axis=1)] * (
            rank_reached[:, -1] & (count_below < rank)[:, 0]
        )

    twice_median = get_value_at_rank((total + 1) // 2) + get_value_at_rank(
        total // 2 + 1
    )
    return own[["city_id", "utc_day", "value"]].assign(
        neighbours=total[:, 0], twice_median=twice_median
    )
