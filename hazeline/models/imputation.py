"""Impute the provider's AQI where it is missing or out of range."""

import logging

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import array_literal
from hazeline.functions.measures import is_valid_aqi
from hazeline.functions.time import DAY
from hazeline.models.common import TEST_DAYS, complete, first_test_day
from hazeline.operators.skew import estimate_task_count
from hazeline.schema import POLLUTANTS

log = logging.getLogger(__name__)

AQI_SCALE_MIDPOINT = 3
NUM_BINS = 256

# Bins are built from log-scale histogram cells 0.5% wide; _NUM_CELLS covers every storable concentration.
_CELLS_PER_LOG_UNIT = 200
_NUM_CELLS = 2800

# MLlib samples maxBins squared rows to find split points, so this lets it see every bin regardless of partitioning.
_MAX_SPLIT_POINTS = 46_340


def predict_aqi(readings: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Predict AQI from the six pollutants, for missing or invalid values (``impute``) and held-out days (``test``).

    AQI is the worst of several per-pollutant bands, a structure that suits a decision tree.
    """
    is_valid = F.coalesce(is_valid_aqi(), F.lit(False))
    is_test = F.col("ts") >= F.timestamp_seconds(
        F.lit(first_test_day(readings, test_days) * DAY)
    )
    binned = complete(readings).withColumns(
        _build_quantile_bins(complete(readings).filter(is_valid & ~is_test))
    )
    with_features = VectorAssembler(
        inputCols=POLLUTANTS, outputCol="features"
    ).transform
    train_df = binned.filter(is_valid & ~is_test)
    inference_df = binned.filter(~is_valid | is_test)
    if train_df.isEmpty():
        log.warning("there are no readings before the test days to learn from")
        predictions = inference_df.withColumn("prediction", F.lit(AQI_SCALE_MIDPOINT))
    else:
        tree = DecisionTreeClassifier(
            labelCol="aqi", maxDepth=9, maxBins=_MAX_SPLIT_POINTS, minInstancesPerNode=2
        )
        # MLlib caches each partition as one block of objects, many times larger than the same rows on disk.
        repartitioned = train_df.select("record_id", "aqi", *POLLUTANTS).repartition(
            estimate_task_count(readings), "record_id"
        )
        predictions = (
            tree.setSeed(0)
            .fit(with_features(repartitioned))
            .transform(with_features(inference_df))
        )
    return predictions.select(
        "record_id",
        F.when(is_valid, "test").otherwise("impute").alias("usage"),
        "aqi",
        F.col("prediction").cast("int").alias("predicted_aqi"),
    )


def _build_quantile_bins(train_df: DataFrame) -> dict[str, Column]:
    """Return a bin index expression per pollutant. Bins hold roughly equal numbers of training rows."""
    cells = [
        F.floor(F.log1p(name) * _CELLS_PER_LOG_UNIT).cast("int") for name in POLLUTANTS
    ]
    counts = np.zeros((len(POLLUTANTS), _NUM_CELLS), np.int64)
    for idx, cell, count in (
        train_df.select(F.posexplode(F.array(*cells)))
        .groupBy("pos", "col")
        .count()
        .collect()
    ):
        counts[idx, cell] = count
    bins = (counts.cumsum(axis=1) - counts) * NUM_BINS // max(counts[0].sum(), 1)
    return {
        name: F.get(array_literal(bins[idx].tolist(), "int"), cells[idx])
        for idx, name in enumerate(POLLUTANTS)
    }
