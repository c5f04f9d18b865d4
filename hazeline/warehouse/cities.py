"""City dimension maintenance. The natural key is the exact name and country, compared with null-safe equality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.columns import reasons
from hazeline.functions.sphere import has_valid_coordinates
from hazeline.operators.joins import lookup_join
from hazeline.operators.ranking import with_row_number
from hazeline.schema import ALERTS, CITIES, COORDINATE_TYPE, READINGS
from hazeline.sources.dataset import ROSTER_SCHEMA
from hazeline.sources.table import Table
from hazeline.sources.warehouse import ParquetWarehouse, Store, Warehouse
from hazeline.sources.workspace import materialize
from hazeline.warehouse.constraints import conform, field_checks, record_refusals

COORDINATE_COLUMNS = ("latitude", "longitude")

# Name, country, latitude and longitude of the cities that a new installation monitors by default.
SEED_CITIES = (
    ("Nairobi", "KE", -1.286389, 36.817223),
    ("London", "GB", 51.507351, -0.127758),
    ("New York", "US", 40.712776, -74.005974),
    ("Delhi", "IN", 28.613939, 77.209023),
    ("Beijing", "CN", 39.904202, 116.407394),
)


def build_seed_roster(spark: SparkSession) -> DataFrame:
    """Return ``SEED_CITIES`` as a roster DataFrame."""
    return spark.createDataFrame(
        [(line_id, *city) for line_id, city in enumerate(SEED_CITIES, 1)], ROSTER_SCHEMA
    )


def seed(warehouse: Warehouse, roster_df: DataFrame, rejects_table: Table) -> DataFrame:
    """Insert the roster's new cities into the dimension and return the outcome of each line.

    The outcome is ``rejected`` (written to ``rejects_table`` with its reasons), ``exists`` (already stored),
    ``inserted`` (assigned the next available id) or ``repeated`` (a duplicate of an earlier line).
    """
    existing_df = warehouse.read(CITIES)
    attribute_fields = CITIES.fields[1:]
    validated_df = roster_df.withColumns(
        {
            "identity": _city_dedup_key(),
            "reasons": reasons(field_checks(attribute_fields)),
        }
    )
    record_refusals(
        rejects_table, validated_df.filter("reasons is not null").drop("identity")
    )
    first_ids_df = (
        validated_df.filter("reasons is null")
        .select("identity", "line_id")
        .unionByName(
            existing_df.select(_city_dedup_key(), "city_id"), allowMissingColumns=True
        )
        .groupBy("identity")
        .agg(F.min("line_id").alias("first_line"), F.min("city_id").alias("first_city"))
    )
    outcome = (
        F.when(F.col("reasons").isNotNull(), "rejected")
        .when(F.col("first_city").isNotNull(), "exists")
        .when(F.col("line_id") == F.col("first_line"), "inserted")
        .otherwise("repeated")
    )
    outcomes_df = materialize(
        lookup_join(
            validated_df, first_ids_df, ["identity"], "line_id", "left", salts=1
        ).withColumn("outcome", outcome)
    )

    max_city_id = existing_df.agg(F.max("city_id")).first()[0] or 0
    new_df = with_row_number(
        conform(outcomes_df.filter("outcome = 'inserted'"), attribute_fields),
        ["line_id"],
        "serial",
    )
    new_df = new_df.withColumn("city_id", F.col("serial") + max_city_id)
    warehouse.append(CITIES, new_df.select(*CITIES.columns))

    existing_city_id = F.when(F.col("outcome") == "exists", F.col("first_city")).alias(
        "existing_city_id"
    )
    inserted_df = new_df.select(
        "line_id", F.col("city_id").alias("new_city_id"), *COORDINATE_COLUMNS
    )
    return outcomes_df.select("line_id", "outcome", existing_city_id).join(
        inserted_df, "line_id", "left"
    )


def correct_coordinates(dimension: Table, roster_df: DataFrame) -> None:
    """Update each city's coordinates from its last roster line with valid coordinates. Ids never change."""
    coordinates = F.struct(
        *(F.col(name).cast(COORDINATE_TYPE).alias(name) for name in COORDINATE_COLUMNS)
    )
    corrections_df = (
        roster_df.filter(has_valid_coordinates())
        .groupBy(_city_dedup_key())
        .agg(F.max_by(coordinates, "line_id").alias("corrected"))
    )

    def apply_corrections(cities_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            cities_df.select("*", _city_dedup_key()),
            corrections_df,
            ["identity"],
            "city_id",
            "left",
            salts=1,
        )
        updated_df = joined_df.withColumns(
            {name: F.coalesce(f"corrected.{name}", name) for name in COORDINATE_COLUMNS}
        )
        return updated_df.select(*CITIES.columns)

    dimension.update(apply_corrections)


def merge_duplicates(source: Store, target: ParquetWarehouse) -> None:
    """Deduplicate cities, keeping the lowest id, and remap their readings and alerts to that id.

    ``target`` may be ``source`` itself. The dimension is written last, so an interrupted run is safe to
    retry. All current and former ids are recorded in the target's id map (see :func:`get_id_map_table`).
    """
    cities_df = source.read(CITIES).select("*", _city_dedup_key())
    canonical_ids_df = cities_df.groupBy("identity").agg(
        F.min("city_id").alias("kept_city_id")
    )
    cities_df = lookup_join(
        cities_df, canonical_ids_df, ["identity"], "city_id", salts=1
    )
    id_map_df = cities_df.select("city_id", "kept_city_id")
    get_id_map_table(target).update(
        lambda existing_df: existing_df.join(
            id_map_df, "city_id", "left_anti"
        ).unionByName(id_map_df)
    )

    remapped_ids_df = get_id_map_table(target).read().filter("city_id != kept_city_id")
    for spec in (READINGS, ALERTS):
        facts_df = lookup_join(
            source.read(spec), remapped_ids_df, ["city_id"], spec.key, "left"
        )
        facts_df = facts_df.withColumn("city_id", F.coalesce("kept_city_id", "city_id"))
        target.table(spec).replace(facts_df.drop("kept_city_id"))
    target.table(CITIES).replace(
        cities_df.filter("city_id = kept_city_id").select(*CITIES.columns)
    )


def get_id_map_table(warehouse: ParquetWarehouse) -> Table:
    """Return the table that maps each city id to its canonical id after deduplication."""
    return warehouse.side_table(
        "city_id_map", schema="city_id bigint, kept_city_id bigint"
    )


def _city_dedup_key() -> Column:
    """Return the natural key as a struct, which makes comparisons of its fields null-safe."""
    return F.struct("city_name", "country").alias("identity")
