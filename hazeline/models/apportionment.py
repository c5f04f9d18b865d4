"""Source apportionment: decompose pollution into the contributions of a few sources.

Each city-day is modelled as a non-negative mix of source profiles shared by all cities: a non-negative matrix
factorisation fitted by alternating least squares. The profile matrix is small. The mixing weights stay on the
executors, which return only their cross-products to the driver.
"""

from collections.abc import Callable, Iterator
from itertools import combinations, permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.columns import array_literal
from hazeline.functions.measures import mean, null_if_negative
from hazeline.functions.time import utc_day
from hazeline.models.common import NotConverged
from hazeline.schema import POLLUTANTS
from hazeline.sources.workspace import materialize

# The source type that each pollutant is a tracer of. A learned profile is named after its strongest tracer.
TRACERS = {
    "pm25": "smoke",
    "pm10": "dust",
    "co": "combustion",
    "no2": "traffic",
    "o3": "photochemistry",
    "so2": "industry",
}

# Number of bins per pollutant share in the histogram of all city-days used for the coarse fit.
_GRID = 12

_MOST_STEPS = 20_000


def estimate_source_contributions(
    readings: DataFrame, cities: DataFrame, sources: int = 4, tolerance: float = 0.002
) -> DataFrame:
    """Estimate each source's ``share`` of a city's pollution and its mean contribution to each pollutant, in µg/m³.

    Profiles are fitted on all city-days that have all six pollutants, iterating until no entry changes by more than
    ``tolerance``. Each day is then decomposed using its observed pollutants, provided it has at least ``sources`` of
    them. ``misfit`` is the mean relative residual over the city's days. A city that has readings but cannot be
    apportioned gets a single row with the ``reason``.
    """
    by_day = readings.where("city_id is not null").groupBy(
        "city_id", utc_day().alias("utc_day")
    )
    days = materialize(
        by_day.agg(*(mean(null_if_negative(name)).alias(name) for name in POLLUTANTS))
    )
    geometric_means = (
        days.dropna()
        .agg(*(F.round(F.exp(F.avg(F.log1p(name))), 6) for name in POLLUTANTS))
        .first()
    )
    has_complete_days = None not in geometric_means
    scales = np.array([value or 1.0 for value in geometric_means])
    profiles = _fit_profiles(days.dropna(), scales, sources, tolerance)

    def apportion_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scaled = batch[list(POLLUTANTS)].to_numpy(float) / scales
            for observed_mask in np.unique(~np.isnan(scaled), axis=0):
                row_mask = (np.isnan(scaled) != observed_mask).all(axis=1)
                samples = scaled[row_mask][:, observed_mask]
                observed_profiles = profiles[:, observed_mask]
                weights = _solve_mixing_weights(samples, observed_profiles)
                misfit = _row_norms(samples - weights @ observed_profiles) / _row_norms(
                    samples, at_least=1e-12
                )
                yield batch.loc[row_mask, ["city_id"]].assign(
                    misfit=misfit[:, 0], weights=list(weights)
                )

    contributions = (
        days.where(F.lit(has_complete_days))
        .dropna(thresh=sources, subset=POLLUTANTS)
        .mapInPandas(
            apportion_days, "city_id long, misfit double, weights array<double>"
        )
        .select("city_id", "misfit", F.posexplode("weights").alias("number", "weight"))
        .groupBy("city_id", "number")
        .agg(
            F.count("*").alias("days"),
            F.avg("weight").alias("weight"),
            F.avg("misfit").alias("misfit"),
        )
    )
    profile = F.get(
        array_literal((profiles * scales).tolist(), "array<double>"), F.col("number")
    )
    mass = F.col("weight") * F.get(
        array_literal(profiles.sum(axis=1).tolist(), "double"), F.col("number")
    )
    reason = (
        "too_few_pollutants" if has_complete_days else "no_complete_days_to_learn_from"
    )
    return (
        cities.join(days.select("city_id").distinct(), "city_id")
        .join(contributions, "city_id", "left")
        .select(
            "city_id",
            "city_name",
            F.get(F.lit(_assign_tracers(profiles)), F.col("number")).alias("source"),
            F.zeroifnull("days").alias("days"),
            F.try_divide(mass, F.sum(mass).over(Window.partitionBy("city_id"))).alias(
                "share"
            ),
            *(
                (F.col("weight") * profile[axis]).alias(name)
                for axis, name in enumerate(POLLUTANTS)
            ),
            "misfit",
            F.when(F.col("number").isNull(), reason).alias("reason"),
        )
    )


def _fit_profiles(
    days: DataFrame, scales: np.ndarray, sources: int, tolerance: float
) -> np.ndarray:
    """Initialise the profiles from the most extreme days, fit on a histogram of all days, then refine on the full data.

    The grid bounds the histogram's size. Running the many early iterations on it saves a full pass for each one.
    """
    scaled = [
        F.col(name) / float(scale)
        for name, scale in zip(POLLUTANTS, scales, strict=True)
    ]
    nonzero_days = days.where(sum(scaled) > 0)
    shares = nonzero_days.select(*(level / sum(scaled) for level in scaled)).toDF(
        *POLLUTANTS
    )
    norm = F.sqrt(sum(F.col(name) ** 2 for name in POLLUTANTS))
    bins = shares.groupBy(*(F.floor(F.col(name) * _GRID) for name in POLLUTANTS)).agg(
        F.array(
            *(
                F.round(F.avg(F.col(name) / norm), 9) * F.sqrt(F.count("*"))
                for name in POLLUTANTS
            )
        ).alias("mix")
    )
    histogram = np.array(
        sorted(row.mix for row in bins.select("mix").collect())
    ).reshape(-1, len(POLLUTANTS))
    coarse_fit = _iterate_until_converged(
        _select_extreme_mixes(shares, sources),
        lambda profiles: _sufficient_statistics(histogram, profiles),
        tolerance / 10,
    )
    return _iterate_until_converged(
        coarse_fit,
        lambda profiles: _total_sufficient_statistics(days, scales, profiles),
        tolerance,
    )


def _select_extreme_mixes(shares: DataFrame, sources: int) -> np.ndarray:
    """Select initial profiles by successive projection: each is the mix furthest from the span of the earlier ones."""
    profiles, projector = np.eye(sources, len(POLLUTANTS)), np.eye(len(POLLUTANTS))
    for index in range(sources):
        residuals = (
            sum(F.col(name) * weight for name, weight in zip(POLLUTANTS, row))
            for row in projector.tolist()
        )
        furthest = shares.agg(
            F.max(F.struct(sum(r**2 for r in residuals), F.array(*POLLUTANTS)))
        ).first()[0]
        if furthest is None or furthest[0] < 1e-18:
            break
        profiles[index] = furthest[1]
        direction = _normalise_rows(profiles[[index]] @ projector)
        projector = projector - direction.T @ direction
    return _normalise_rows(profiles)


def _iterate_until_converged(
    profiles: np.ndarray,
    compute_stats: Callable[[np.ndarray], np.ndarray],
    tolerance: float,
) -> np.ndarray:
    for _ in range(_MOST_STEPS):
        previous = profiles
        profiles = _refit_profiles(compute_stats(profiles), profiles)
        if np.abs(profiles - previous).max() <= tolerance:
            return profiles
    raise NotConverged(f"the source profiles still move after {_MOST_STEPS} steps")


def _total_sufficient_statistics(
    days: DataFrame, scales: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    """Sum :func:`_sufficient_statistics` over all city-days."""

    def compute_batch_stats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stats = _sufficient_statistics(
                _normalise_rows(batch.to_numpy() / scales), profiles
            ).ravel()
            yield pd.DataFrame({"cell": np.arange(stats.size), "value": stats})

    cells = (
        days.select(*POLLUTANTS)
        .mapInPandas(compute_batch_stats, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    total = np.zeros((len(profiles), len(profiles) + len(POLLUTANTS)))
    for cell, value in cells.collect():
        total.flat[cell] = value
    return total


def _sufficient_statistics(samples: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Compute the inputs to a refit: the cross-products of the mixing weights with themselves and with the samples."""
    weights = _solve_mixing_weights(samples, profiles)
    return weights.T @ np.hstack([weights, samples])


def _refit_profiles(stats: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Solve for the best profiles with the mixing weights held fixed. An unused source keeps its profile."""
    gram, cross = np.hsplit(stats, [len(profiles)])
    fitted = _solve_nnls(gram, cross.T).T
    return np.where(
        fitted.any(axis=1, keepdims=True), _normalise_rows(fitted), profiles
    )


def _solve_mixing_weights(samples: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    return _solve_nnls(profiles @ profiles.T, samples @ profiles.T)


def _solve_nnls(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares exactly for each row of ``targets``, trying every subset of the few unknowns."""
    best = np.zeros_like(targets)
    best_gain = np.zeros(len(targets))
    for size in range(1, len(gram) + 1):
        for subset in map(list, combinations(range(len(gram)), size)):
            candidate = np.zeros_like(targets)
            candidate[:, subset] = targets[:, subset] @ np.linalg.pinv(
                gram[np.ix_(subset, subset)], hermitian=True
            )
            gain = (candidate * targets).sum(axis=1)
            is_better = (candidate >= 0).all(axis=1) & (gain > best_gain)
            best[is_better], best_gain[is_better] = (
                candidate[is_better],
                gain[is_better],
            )
    return best


def _assign_tracers(profiles: np.ndarray) -> list[str]:
    """Name each profile after a distinct tracer, choosing the assignment that maximises the total tracer loading."""
    assignments = permutations(range(len(POLLUTANTS)), len(profiles))
    best = max(
        assignments, key=lambda tracers: profiles[range(len(profiles)), tracers].sum()
    )
    return [TRACERS[POLLUTANTS[axis]] for axis in best]


def _row_norms(rows: np.ndarray, at_least: float = 0.0) -> np.ndarray:
    return np.linalg.norm(rows, axis=1, keepdims=True).clip(at_least)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, so that a day with an outlier carries no more weight than any other."""
    return rows / _row_norms(rows, at_least=1e-12)
