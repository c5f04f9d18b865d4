"""Exact order statistics from value counts.

Counting by value first reduces each group to its distinct values before sorting. Concentrations have two
decimal places, so their cardinality levels off regardless of how many readings a city sends.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.columns import ColumnOrName, column


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add ``below`` (the sum of ``count`` over preceding rows) and the group's ``total``."""
    window = Window.partitionBy(*keys).orderBy(value)
    cumulative_count = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts.withColumns(
        {"below": cumulative_count - F.col("count"), "total": total}
    )


def percentile(value: ColumnOrName, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent`` of the group at or below it."""
    reaches_rank = (F.col("below") + F.col("count")) * 100 >= F.col("total") * percent
    return F.min(F.when(reaches_rank, column(value)))


def middle_value(value: ColumnOrName) -> Column:
    """Return the value for the group's one or two middle rows and null elsewhere. Their mean is the median."""
    below, total = F.col("below"), F.col("total")
    return F.when(
        (below * 2 <= total) & ((below + F.col("count")) * 2 >= total), column(value)
    )
