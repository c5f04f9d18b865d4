"""Detect readings whose pollutant mix is anomalous for their city, even if no individual limit is exceeded."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.models.common import complete, fit_gaussians
from hazeline.operators.joins import lookup_join
from hazeline.operators.layout import with_columns_evaluated_once
from hazeline.schema import POLLUTANTS
from hazeline.sources.workspace import materialize


def detect_anomalies(
    readings: DataFrame, threshold: float = 30.0, min_samples: int = 100
) -> DataFrame:
    """Return readings whose squared Mahalanobis distance from their city's mean, in log space, exceeds ``threshold``."""
    log_levels = complete(readings).filter("city_id is not null")
    log_levels = log_levels.select(
        "record_id",
        "city_id",
        "ts",
        *(F.log1p(name).alias(name) for name in POLLUTANTS),
    )
    n_features = len(POLLUTANTS)
    pairs = list(combinations_with_replacement(range(n_features), 2))
    baselines = fit_gaussians(log_levels, "city_id", POLLUTANTS, min_samples).select(
        "city_id",
        "samples",
        "means",
        *(
            (F.col("precision")[i * n_features + j] * (1 if i == j else 2)).alias(
                f"weight_{i}_{j}"
            )
            for i, j in pairs
        ),
    )
    offsets = {
        f"offset_{i}": F.col(name) - F.col("means")[i]
        for i, name in enumerate(POLLUTANTS)
    }
    score = F.expr(
        " + ".join(f"offset_{i} * offset_{j} * weight_{i}_{j}" for i, j in pairs)
    )
    return (
        with_columns_evaluated_once(
            lookup_join(log_levels, materialize(baselines), ["city_id"], "record_id"),
            offsets,
        )
        .select("record_id", "city_id", "ts", "samples", score.alias("score"))
        .filter(F.col("score") > threshold)
    )
