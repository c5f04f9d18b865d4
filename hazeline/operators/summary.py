"""Mergeable aggregates of readings, so stored summaries can be updated without rescanning the raw data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.measures import null_if_negative
from hazeline.schema import CONCENTRATION_TYPE, Field

_SUM_TYPE = "decimal(18,2)"


@dataclass(frozen=True)
class Summary:
    """Aggregates per city and ``period``: reading count, maximum AQI, and each pollutant's count, sum and maximum.

    Null and negative values are excluded from the pollutant aggregates.
    """

    period: Field
    pollutants: tuple[str, ...]

    @property
    def keys(self) -> tuple[str, str]:
        return "city_id", self.period.name

    @property
    def schema(self) -> str:
        pollutant_fields = (
            f"{p}_values bigint, {p}_sum {_SUM_TYPE}, {p}_max {CONCENTRATION_TYPE}"
            for p in self.pollutants
        )
        period_field = f"{self.period.name} {self.period.type}"
        return ", ".join(
            (
                "city_id bigint",
                period_field,
                "readings bigint",
                "max_aqi int",
                *pollutant_fields,
            )
        )

    def of(self, readings: DataFrame) -> DataFrame:
        """Aggregate readings that already have the key columns."""
        agg_exprs = [F.count("*").alias("readings"), F.max("aqi").alias("max_aqi")]
        for name in self.pollutants:
            value = null_if_negative(name)
            agg_exprs += [
                F.count(value).alias(f"{name}_values"),
                F.sum(value).alias(f"{name}_sum"),
                F.max(value).alias(f"{name}_max"),
            ]
        return readings.groupBy(*self.keys).agg(*agg_exprs)

    def totals(self) -> list[Column]:
        """Return aggregate expressions that merge summaries, preserving column names and types."""
        agg_exprs = [
            F.sum("readings").alias("readings"),
            F.max("max_aqi").alias("max_aqi"),
        ]
        for name in self.pollutants:
            agg_exprs += [
                F.sum(f"{name}_values").alias(f"{name}_values"),
                F.sum(f"{name}_sum").cast(_SUM_TYPE).alias(f"{name}_sum"),
                F.max(f"{name}_max").alias(f"{name}_max"),
            ]
        return agg_exprs

    def add_up(self, summaries: DataFrame) -> DataFrame:
        """Merge partial summaries into one row per key."""
        return summaries.groupBy(*self.keys).agg(*self.totals())

    def combine(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Merge two summary DataFrames into one row per key."""
        return self.add_up(left.unionByName(right))

    @staticmethod
    def mean(name: str) -> Column:
        """Return a pollutant's mean from its sum and count, or null if it has no valid values."""
        return F.try_divide(
            F.col(f"{name}_sum").cast("double"), f"{name}_values"
        ).alias(f"{name}_mean")
