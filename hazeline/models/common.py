"""Shared model utilities: train/test split, complete-case filtering and per-group covariance."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from hazeline.functions.columns import all_of
from hazeline.functions.measures import varies
from hazeline.functions.time import DAY, time_bucket
from hazeline.operators.layout import with_columns_evaluated_once
from hazeline.schema import POLLUTANTS

TEST_DAYS = 7

# A correlation matrix with an eigenvalue below this threshold is numerically singular.
_SINGULARITY_TOLERANCE = 1e-11


class NotConverged(RuntimeError):
    """Raised when an iterative fit fails to converge."""


def first_test_day(readings: DataFrame, test_days: int = TEST_DAYS) -> int:
    """Return the first of the last ``test_days`` UTC days, as an epoch day. Models train only on earlier days."""
    return (readings.agg(time_bucket(F.max("ts"), DAY)).first()[0] or 0) - test_days + 1


def complete(readings: DataFrame) -> DataFrame:
    """Return the readings with valid values for all six pollutants."""
    return readings.where(all_of(F.col(name) >= 0 for name in POLLUTANTS))


def fit_gaussians(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    min_samples: int,
    *extra_aggs: Column,
    optional: Sequence[str] = ()
) -> DataFrame:
    """Compute ``samples``, ``means``, ``covariance`` and its inverse ``precision`` per key. Matrices are row-major.

    Spark aggregates the moments; only the small matrices are sent to Python. Keys with a singular matrix are dropped.
    A constant ``optional`` column is assigned unit variance, so it does not affect the other columns' statistics.
    ``varying`` flags the non-constant columns.
    """

    def variance(name: str) -> Column:
        return F.when(varies(name), F.var_samp(name)).otherwise(1.0)

    # These aggregates need the fewest buffer fields; above 100 fields, Spark disables whole-stage codegen.
    covariance = [
        variance(a) if a == b else F.covar_samp(*sorted((a, b)))
        for a in columns
        for b in columns
    ]
    moments = df.groupBy(key).agg(
        F.count("*").alias("samples"),
        all_of(varies(name) for name in columns if name not in optional).alias(
            "all_vary"
        ),
        F.array(*map(varies, columns)).alias("varying"),
        F.array(*(F.sum(name) / F.count("*") for name in columns)).alias("means"),
        F.array(*covariance).alias("covariance"),
        *extra_aggs,
    )
    invert_udf = F.pandas_udf(_invert_covariances, ArrayType(DoubleType()))
    fitted = moments.where(F.col("all_vary") & (F.col("samples") >= min_samples)).drop(
        "all_vary"
    )
    return with_columns_evaluated_once(
        fitted, {"precision": invert_udf("covariance")}
    ).where("precision is not null")


def _invert_covariances(flattened: pd.Series) -> pd.Series:
    """Invert covariance matrices via their correlation matrices, so the singularity check is scale-invariant."""
    size = round(len(flattened.iloc[0]) ** 0.5)
    matrices = np.stack(flattened).reshape(-1, size, size)
    stddevs = np.sqrt(np.einsum("nii->ni", matrices))
    scales = stddevs[:, :, None] * stddevs[:, None, :]
    correlations = matrices / scales
    invertible = np.linalg.eigvalsh(correlations)[:, 0] > _SINGULARITY_TOLERANCE
    inverses = np.linalg.pinv(correlations, hermitian=True) / scales
    return pd.Series(
        [
            inverse.ravel() if ok else None
            for inverse, ok in zip(inverses, invertible, strict=True)
        ]
    )
