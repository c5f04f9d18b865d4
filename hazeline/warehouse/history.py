"""Reading history maintenance: upserts, compaction and mirror backfills."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.time import utc_day
from hazeline.operators.latest import deduplicate_readings, last_per_key
from hazeline.operators.ranking import with_sequential_id
from hazeline.schema import MEASURES, READINGS, TableSpec
from hazeline.sources.table import Table
from hazeline.sources.warehouse import Warehouse

CONTENT_COLUMNS = ("city_id", "ts", *MEASURES)
_COPIES_PER_TASK = 100_000


def keyed_facts(readings: DataFrame) -> DataFrame:
    """Return the initial load for an :func:`upsert_readings` target, with one row per city and timestamp."""
    return deduplicate_readings(readings, *MEASURES).select(
        *CONTENT_COLUMNS, F.lit("untouched").alias("outcome")
    )


def upsert_readings(target: Table, readings: DataFrame) -> None:
    """Upsert decoded messages by city and timestamp, keeping the message with the highest offset.

    Only the affected day partitions are rewritten. ``outcome`` records the result of the latest upsert
    for each key: ``inserted``, ``updated``, or ``resent`` if the values were unchanged.
    """
    measures = F.struct(*MEASURES)
    changes_df = last_per_key(
        readings.withColumn("new", measures), ["city_id", "ts"], ["msg_offset"], ["new"]
    )
    old_values = F.col("old")
    new_values = F.col("new")
    outcome = (
        F.when(new_values.isNull(), F.col("outcome"))
        .when(old_values.isNull(), "inserted")
        .when(old_values == new_values, "resent")
        .otherwise("updated")
    )

    def apply_changes(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        joined_df = existing_df.select(
            "city_id", "ts", "outcome", measures.alias("old")
        ).join(updates_df, ["city_id", "ts"], "full")
        merged_df = joined_df.withColumns(
            {"now": F.coalesce(new_values, old_values), "outcome": outcome}
        )
        return merged_df.select("city_id", "ts", "now.*", "outcome")

    target.merge(changes_df, apply_changes)


def drop_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by content, keeping the lowest id and counting the occurrences in ``copies``."""
    lineage = (
        [F.min_by("msg_offset", "record_id").alias("msg_offset")]
        if "msg_offset" in readings.columns
        else []
    )
    copy_count = F.sum("copies") if "copies" in readings.columns else F.count("*")
    deduplicated_df = readings.groupBy(*CONTENT_COLUMNS).agg(
        *lineage, copy_count.alias("copies"), F.min("record_id").alias("record_id")
    )
    return deduplicated_df.select("record_id", *deduplicated_df.columns[:-1])


def compact(readings: Table, days: Collection[str] | None = None) -> None:
    """Deduplicate readings and compact the small files left by ingestion, optionally only for the given ``days``."""
    readings.update(lambda df: drop_duplicate_readings(df).drop("copies"), days)


def diff_mirror(
    primary: DataFrame, mirror: DataFrame, content_cols: Sequence[str]
) -> DataFrame:
    """Compare primary and mirror row counts for each distinct combination of ``content_cols``."""
    combined_df = primary.select(
        *content_cols, F.lit(False).alias("mirrored")
    ).unionByName(mirror.select(*content_cols, F.lit(True).alias("mirrored")))
    count_diff = F.col("primary_rows") - F.col("mirror_rows")
    return (
        combined_df.groupBy(*content_cols)
        .agg(
            F.count_if(~F.col("mirrored")).alias("primary_rows"),
            F.count_if("mirrored").alias("mirror_rows"),
        )
        .withColumns(
            {
                "missing_rows": F.greatest(count_diff, F.lit(0)),
                "surplus_rows": F.greatest(-count_diff, F.lit(0)),
            }
        )
    )


def backfill_mirror(
    primary: DataFrame, mirror: Warehouse, spec: TableSpec = READINGS
) -> DataFrame:
    """Append missing facts to the mirror with new ids, and return the differences found per city and day.

    Ids are not compared, as each store may assign its own. Backfilled ids are negative, because ids above the
    mirror's maximum are reserved for future ingestion. Surplus rows are reported but never deleted. Pause
    ingestion while this runs, or an in-flight batch will be treated as missing from the mirror.
    """
    mirror_df = mirror.read(spec)
    content_cols = spec.columns[1:]
    diff_df = with_sequential_id(
        diff_mirror(primary, mirror_df, content_cols), "serial"
    )

    # A row may be missing millions of times. Split its copies into chunks so that no single task generates them all.
    chunk_start = F.explode(
        F.sequence(F.lit(2), "missing_rows", F.lit(_COPIES_PER_TASK))
    )
    chunks_df = (
        diff_df.filter("missing_rows > 1")
        .withColumn("lot", chunk_start)
        .repartition("serial", "lot")
    )
    chunk_end = F.least("missing_rows", F.col("lot") + (_COPIES_PER_TASK - 1))
    duplicates_df = with_sequential_id(
        chunks_df.select(*content_cols, F.explode(F.sequence("lot", chunk_end))),
        "serial",
    )
    missing_df = diff_df.filter("missing_rows > 0").select("serial", *content_cols)
    missing_df = missing_df.union(
        duplicates_df.select(F.col("serial") + diff_df.count(), *content_cols)
    )
    mirror.append(
        spec,
        missing_df.select(
            (get_id_floor(mirror_df, spec) - F.col("serial")).alias(spec.key),
            *content_cols,
        ),
    )

    count_cols = ("primary_rows", "mirror_rows", "missing_rows", "surplus_rows")
    return diff_df.groupBy("city_id", utc_day().alias("utc_day")).agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )


def get_id_floor(existing_df: DataFrame, spec: TableSpec) -> int:
    """Return the lowest existing id if it is negative, otherwise zero. Backfills assign ids below this value."""
    return min(existing_df.agg(F.min(spec.key)).first()[0] or 0, 0)
