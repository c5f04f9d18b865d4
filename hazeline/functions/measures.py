"""Column expressions for pollutant concentrations and the air quality index (AQI)."""

from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.columns import ColumnOrName, column, alias_columns
from hazeline.schema import CONCENTRATION_TYPE, CRITICAL, WARNING

# Health categories and display colours for AQI values 1 to 5.
AQI_LABELS = ("Good", "Fair", "Moderate", "Poor", "Very Poor")
AQI_COLORS = ("#00e400", "#ffff00", "#ff7e00", "#ff0000", "#8f3f97")
UNKNOWN_LABEL = "Unknown"
UNKNOWN_COLOR = "#gray"


def is_valid_aqi(aqi: ColumnOrName = "aqi") -> Column:
    """Check whether the AQI is between 1 and 5."""
    return column(aqi).between(1, len(AQI_LABELS))


def aqi_label(aqi: ColumnOrName = "aqi") -> Column:
    """Map an AQI value to its health category."""
    return F.when(
        is_valid_aqi(aqi), F.element_at(F.lit(list(AQI_LABELS)), column(aqi))
    ).otherwise(UNKNOWN_LABEL)


def aqi_color(aqi: ColumnOrName = "aqi") -> Column:
    """Map an AQI value to its display colour."""
    return F.when(
        is_valid_aqi(aqi), F.element_at(F.lit(list(AQI_COLORS)), column(aqi))
    ).otherwise(UNKNOWN_COLOR)


def severity(measure: Column, value: Column, threshold: Column) -> Column:
    """Classify a violation as critical (AQI of exactly 5 or a pollutant above twice its threshold) or warning."""
    critical = F.when(measure == "aqi", value == len(AQI_LABELS)).otherwise(
        value > threshold * 2
    )
    return F.when(critical, CRITICAL).otherwise(WARNING)


def is_critical(level: ColumnOrName = "alert_level") -> Column:
    """Check whether a stored alert is critical, returning false for a null level."""
    return column(level).eqNullSafe(CRITICAL)


def null_if_negative(value: ColumnOrName) -> Column:
    """Replace negative concentrations, which are fault codes, with null."""
    return F.when(column(value) >= 0, column(value))


def to_hundredths(value: ColumnOrName) -> Column:
    """Scale a concentration to integer hundredths, which are exact and much cheaper to sum and sort than decimals."""
    return (column(value) * 100).cast("bigint")


def from_hundredths(hundredths: ColumnOrName) -> Column:
    """Convert integer hundredths to a decimal concentration. Inverse of :func:`to_hundredths`."""
    return (column(hundredths).cast("decimal(10,0)") * F.lit(Decimal("0.01"))).cast(
        CONCENTRATION_TYPE
    )


def mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean concentration as a double.

    Uses a single division of integers, so equal means yield identical doubles regardless of row count or partitioning.
    """
    return F.try_divide(to_hundredths(F.sum(value)), F.count(value) * 100)


def rounded_mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the exact mean of non-negative concentrations, rounded half up to two decimals.

    Avoids double rounding: ``avg`` rounds to six decimals first, so a mean just below the midpoint could round up.
    """
    count = F.count(value)
    return from_hundredths(
        F.call_function("div", F.sum(value) * 200 + count, F.nullifzero(count * 2))
    )


def mean_exceeds(value: ColumnOrName, threshold: int) -> Column:
    """Aggregate function: check whether the exact mean is strictly greater than ``threshold``."""
    return F.sum(value) > F.count(value) * threshold


def unpivot_measures(
    names: Iterable[str],
    build_fields: Callable[[str], Mapping[str, Column]],
    name_col: str = "pollutant",
) -> Column:
    """Generate one row per measure, with its name in ``name_col`` and the columns from ``build_fields(name)``."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(name).alias(name_col), *alias_columns(build_fields(name))
                )
                for name in names
            )
        )
    )


def varies(value: ColumnOrName) -> Column:
    """Aggregate function: check whether values differ, avoiding the floating-point error of a variance test."""
    return F.min(value) < F.max(value)


def pearson(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Aggregate function: correlate two non-null columns; null if either is constant, where ``corr`` may fail."""
    return F.when(
        varies(a) & varies(b),
        F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)),
    )
