"""Deduplicate to the first or last row per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import alias_columns


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the ``order_by`` and ``value_cols`` columns of each key's last row, sorted by ``order_by``.

    Partial aggregation means each task shuffles at most one row per key. ``totals`` are additional
    aggregates over all rows of a key, computed in the same pass.
    """
    totals = totals or {}
    last_row = F.max(F.struct(*order_by, *value_cols)).alias("_row")
    return (
        df.groupBy(*keys)
        .agg(last_row, *alias_columns(totals))
        .select(*keys, "_row.*", *totals)
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the first row per key; see :func:`last_per_key`."""
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*order_by, *value_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def latest_per_city(
    readings: DataFrame, *measures: str, totals: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return each city's latest reading (highest ``record_id`` on ties). ``totals`` aggregate all its readings."""
    return last_per_key(
        readings.filter("city_id is not null"),
        ["city_id"],
        ["ts", "record_id"],
        measures,
        totals,
    )


def deduplicate_readings(readings: DataFrame, *measures: str) -> DataFrame:
    """Deduplicate readings by city and timestamp, keeping the highest ``record_id``."""
    return last_per_key(
        readings.filter("city_id is not null"),
        ["city_id", "ts"],
        ["record_id"],
        measures,
    )
