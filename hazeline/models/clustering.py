"""K-means clustering of cities by pollutant profile.

MLlib's k-means samples its initial centres per partition, so a different file layout gives different clusters.
Here they are sampled deterministically from all cities using a hash of each row. Several initialisations (starts)
are fitted in parallel, sharing one aggregation per Lloyd iteration.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import array_literal
from hazeline.functions.measures import null_if_negative
from hazeline.models.common import NotConverged
from hazeline.operators.layout import with_columns_evaluated_once
from hazeline.schema import POLLUTANTS
from hazeline.sources.workspace import materialize

# Lloyd's algorithm always converges. Only a cycle caused by rounding could reach this iteration limit.
_MOST_STEPS = 1000

# Features and centres are rounded to this many digits, so that summation order cannot change a city's cluster.
_DIGITS = 11

Centres = list[list[float]]


class _Fit(NamedTuple):
    """The result of one k-means run. Better fits sort first.

    Cities are assigned to the nearest of ``seeds``, and ``means`` are the centroids of the resulting clusters.
    """

    empty_clusters: int
    cost: float
    seeds: Centres
    means: Centres


def city_clusters(
    readings: DataFrame, clusters: int = 5, tolerance: float = 0.002, starts: int = 12
) -> DataFrame:
    """Return each city that measures all pollutants, with its cluster and its distance from that cluster's mean.

    Each of the ``starts`` initialisations runs until the fraction of cities that would change cluster is at most
    ``tolerance``. The fit with the fewest empty clusters, then the lowest cost, is used.
    """
    cities = standardised_profiles(readings)
    best = min(
        _run_lloyd(cities, _init_centres(cities, clusters, starts), tolerance),
        default=_Fit(0, 0, [], []),
    )
    seed_dists, mean_dists = (
        _squared_distances(array_literal(centres, "array<double>"))
        for centres in (best.seeds, best.means)
    )
    assigned = cities.withColumn("cluster_id", _nearest_centre_index(seed_dists))
    return assigned.select(
        "city_id",
        "readings",
        "cluster_id",
        F.sqrt(F.get(mean_dists, "cluster_id")).alias("distance"),
    )


def standardised_profiles(readings: DataFrame) -> DataFrame:
    """Return each city's mean log concentration of each pollutant, as a z-score across all cities."""
    log_means = (
        F.round(F.avg(F.log1p(null_if_negative(name))), _DIGITS).alias(name)
        for name in POLLUTANTS
    )
    profiles = materialize(
        readings.groupBy("city_id")
        .agg(F.count("*").alias("readings"), *log_means)
        .dropna()
    )
    summary = profiles.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in POLLUTANTS)
    ).first()
    scaled = {}
    for name, stats in zip(POLLUTANTS, summary, strict=True):
        mean, stddev = (round(value or 0.0, _DIGITS) for value in stats)
        scaled[name] = (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
    return profiles.withColumns(scaled)


def _squared_distances(centres: Column) -> Column:
    def squared_distance(centre: Column) -> Column:
        return sum(
            (F.col(name) - centre[axis]) ** 2 for axis, name in enumerate(POLLUTANTS)
        )

    return F.transform(centres, squared_distance)


def _nearest_centre_index(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _distances_per_start(cities: DataFrame, **centres: list[Centres]) -> DataFrame:
    """Return one row per city and ``start``, with the squared distances to each named set of that start's centres."""
    zipped = F.arrays_zip(
        *(
            array_literal(values, "array<array<double>>").alias(name)
            for name, values in centres.items()
        )
    )
    exploded = cities.select("*", F.posexplode(zipped).alias("start", "centres"))
    return with_columns_evaluated_once(
        exploded, {name: _squared_distances(F.col("centres")[name]) for name in centres}
    )


def _init_centres(cities: DataFrame, clusters: int, starts: int) -> list[Centres]:
    """Initialise centres with k-means++ over all cities, using the Gumbel-max trick for distance-weighted sampling.

    Some starts weight by a higher power of the distance than its square, which helps find rare types of city.
    """
    initial_centres: list[Centres] = [[] for _ in range(starts)]
    for index in range(clusters):
        uniform = (
            F.shiftrightunsigned(F.xxhash64("city_id", "start", F.lit(index)), 12) + 0.5
        ) / 2**52
        min_sq_dist = F.coalesce(F.array_min("chosen"), F.lit(1.0))
        sampling_key = F.log(-F.log(uniform)) - F.log(min_sq_dist) * (
            1 + F.col("start") % 3
        )
        candidates = _distances_per_start(cities, chosen=initial_centres).filter(
            min_sq_dist > 0
        )
        for start, centre in (
            candidates.groupBy("start")
            .agg(F.min_by(F.array(*POLLUTANTS), sampling_key))
            .collect()
        ):
            initial_centres[start].append(centre)
    return [centres for centres in initial_centres if centres]


def _run_lloyd(
    cities: DataFrame, initial_centres: list[Centres], tolerance: float
) -> list[_Fit]:
    """Run Lloyd's algorithm from each set of initial centres until it converges."""
    cluster = _nearest_centre_index(F.col("seeds"))
    next_cluster = _nearest_centre_index(F.col("means"))
    aggregates = (
        F.count("*").alias("cities"),
        F.count_if(cluster != next_cluster).alias("moving"),
        F.sum(F.get("means", cluster)).alias("cost"),
        F.array(*map(F.avg, POLLUTANTS)).alias("mean"),
    )
    fits = []
    seeds = initial_centres
    means = initial_centres
    for step in range(_MOST_STEPS):
        if not means:
            return fits
        groups = _distances_per_start(cities, seeds=seeds, means=means).groupBy(
            "start", next_cluster.alias("wanted")
        )
        rows, unconverged = groups.agg(*aggregates).collect(), []
        for start, centres in enumerate(means):
            stats = {row.wanted: row for row in rows if row.start == start}
            total, reassigned, cost = (
                sum(row[name] for row in stats.values())
                for name in ("cities", "moving", "cost")
            )
            if step and reassigned <= tolerance * total:
                fits.append(
                    _Fit(
                        len(centres) - len(stats),
                        round(cost / total, 8),
                        seeds[start],
                        centres,
                    )
                )
            else:
                new_centres = [
                    stats[index].mean if index in stats else centre
                    for index, centre in enumerate(centres)
                ]
                unconverged.append((centres, np.round(new_centres, _DIGITS).tolist()))
        seeds = [before for before, _ in unconverged]
        means = [after for _, after in unconverged]
    raise NotConverged(f"the clusters still move after {_MOST_STEPS} steps")
