"""Joins between a large DataFrame and a much smaller lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.layout import estimate_size_bytes

# The Bloom filter has at most this many 64-bit rows, so it can always be broadcast.
_BLOOM_FILTER_ROWS = 1 << 19


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``table`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    salts: int = 16,
) -> DataFrame:
    """Join ``rows`` with a much smaller ``lookup_df``; ``how`` is inner, left, left_semi or left_anti.

    The lookup table is broadcast if it fits. Otherwise it is replicated ``salts`` times and ``rows`` is salted
    by hashing ``spread_by``. Because the salt forces a dedicated shuffle on both sides, adaptive query execution
    can also split any partitions that remain skewed. If the lookup table is not much smaller than ``rows``,
    pass ``salts=1``: nothing is replicated, and only the hot keys are split.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), salts).cast("int"))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def filter_by_keys(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join ``rows`` with ``lookup_df`` on the join keys ``on``.

    If the keys are too large to broadcast, a single-hash Bloom filter drops most non-matching rows before the shuffle.
    """
    keys = lookup_df.select(*on)
    if not fits_broadcast(keys):
        key_hash = F.xxhash64(
            *(F.col(name).cast(rows.schema[name].dataType) for name in on)
        )
        slot = F.pmod(F.shiftright(key_hash, 6), _BLOOM_FILTER_ROWS)
        bitmask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
        )
        bloom_filter = keys.groupBy(slot.alias("_slot")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        candidates = rows.withColumn("_slot", slot).join(
            F.broadcast(bloom_filter), "_slot"
        )
        rows = candidates.filter(bitmask.bitwiseAND(F.col("_bits")) != 0).drop(
            "_slot", "_bits"
        )
    return lookup_join(rows, keys.distinct(), on, on[0], "left_semi", salts=1)


def with_city(
    rows: DataFrame, cities: DataFrame, spread_by: str, *details: str
) -> DataFrame:
    """Add the ``details`` columns from ``cities``, dropping rows with no matching city."""
    return lookup_join(rows, cities.select("city_id", *details), ["city_id"], spread_by)


def with_city_known(rows: DataFrame, cities: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``city_known`` flag indicating whether each row's ``city_id`` exists in ``cities``."""
    known_cities = cities.select("city_id", F.lit(True).alias("city_known"))
    joined = lookup_join(rows, known_cities, ["city_id"], spread_by, "left")
    return joined.withColumn("city_known", F.col("city_known").isNotNull())
