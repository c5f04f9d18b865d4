"""UTC date and time arithmetic, and ISO 8601 parsing and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.columns import ColumnOrName, column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_ISO_8601 = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
_ISO_8601_FULL = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d\z"


def time_bucket(ts: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing ``ts``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / bucket_seconds)


def period_start(ts: ColumnOrName, bucket_seconds: int) -> Column:
    """Truncate ``ts`` to the start of its time bucket."""
    return F.timestamp_seconds(time_bucket(ts, bucket_seconds) * bucket_seconds)


def utc_day(ts: ColumnOrName = "ts") -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def utc_hour(ts: ColumnOrName = "ts") -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return F.pmod(time_bucket(ts, HOUR), 24).cast("int")


def hour_bit(ts: ColumnOrName = "ts") -> Column:
    """Encode the UTC hour as a bitmask. ``bit_count(bit_or(...))`` counts distinct hours without a second shuffle."""
    return F.call_function("shiftleft", F.lit(1), utc_hour(ts))


def week_start(ts: ColumnOrName = "ts") -> Column:
    """Return the Monday of the UTC week containing ``ts``."""
    return F.trunc(utc_day(ts), "week")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def clock(ts: ColumnOrName) -> Column:
    """Format the UTC time of day, e.g. ``07:05:09``."""
    parts = (
        utc_hour(ts),
        F.pmod(time_bucket(ts, MINUTE), 60),
        F.pmod(F.unix_seconds(ts), 60),
    )
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))


def format_iso(ts: ColumnOrName) -> Column:
    """Format ``ts`` as ISO 8601 in UTC with second precision, e.g. ``2024-03-21T07:05:00+00:00``."""
    return F.concat(utc_day(ts).cast("string"), F.lit("T"), clock(ts), F.lit("+00:00"))


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    text = column(text)
    minute_prefix = F.substring(text, 1, 16)
    suffix = F.substr(text, F.lit(17))
    normalized = F.concat(
        minute_prefix,
        F.when(suffix.startswith(":"), "").otherwise(":00"),
        F.replace(suffix, F.lit(","), F.lit(".")),
        F.when(suffix.rlike("[Z+-]"), "").otherwise("Z"),
    )
    return (
        F.when(text.rlike(_ISO_8601_FULL), text)
        .when(text.rlike(_ISO_8601), normalized)
        .try_cast("timestamp")
    )
