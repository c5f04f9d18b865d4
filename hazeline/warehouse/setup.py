"""Warehouse creation and initial load of historical data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.joins import filter_by_keys, lookup_join
from hazeline.schema import CITIES, STAR_SCHEMA_TABLES, TableSpec
from hazeline.sources.warehouse import ParquetWarehouse, Store
from hazeline.sources.workspace import materialize, short_lived_stages
from hazeline.warehouse.constraints import (
    conform,
    pending_keys,
    record_refusals,
    with_reasons,
)


def initialise(warehouse: ParquetWarehouse, source: Store) -> None:
    """Create any missing tables and load ``source`` into them, enforcing their constraints. This is idempotent.

    Rejected rows are written with their reasons to a side table named ``<table>_refused``.
    """
    warehouse.create()
    for spec in STAR_SCHEMA_TABLES:
        load(warehouse, spec, source.read(spec))


@short_lived_stages()
def load(warehouse: ParquetWarehouse, spec: TableSpec, rows: DataFrame) -> None:
    """Append the valid ``rows`` whose key is not already in the table.

    One column-pruned scan finds the rejected and new keys. Full rows are read only if there are any to write.
    """
    key = spec.key
    cities_df = warehouse.read(CITIES)
    existing_df = warehouse.read(spec)
    # An empty table has no keys to compare, and keys of a different type can only be compared after casting.
    compare_keys = (
        bool(warehouse.table(spec).partitions())
        and rows.select(key).dtypes == existing_df.select(key).dtypes
    )
    keys_df = pending_keys(rows, spec, cities_df, existing_df if compare_keys else None)
    pending_df = materialize(
        keys_df if compare_keys else keys_df.filter("status != 'new'")
    )
    statuses = {
        status for (status,) in pending_df.select("status").distinct().collect()
    }

    duplicate_candidates_df = (
        filter_by_keys(rows, pending_df.filter("status = 'repeated'"), [key])
        if "repeated" in statuses
        else rows.limit(0)
    )
    validated_df = with_reasons(
        rows, spec, cities_df, may_repeat=duplicate_candidates_df
    )
    rejected_df = (
        validated_df.filter("reasons is not null")
        if statuses & {"repeated", "broken"}
        else validated_df.limit(0)
    )
    record_refusals(warehouse.side_table(f"{spec.name}_refused"), rejected_df)

    valid_df = conform(
        validated_df.filter("reasons is null").drop("reasons"), spec.fields
    )
    if not compare_keys:
        warehouse.append(spec, valid_df.join(existing_df, key, "left_anti"))
    elif "new" in statuses:
        warehouse.append(
            spec,
            lookup_join(
                valid_df,
                pending_df.filter("status = 'new'"),
                [key],
                key,
                "left_semi",
                salts=1,
            ),
        )


def describe(store: Store) -> DataFrame:
    """Return one row per star schema column with its stored type, constraints, row count and null count."""

    def profile_table(spec: TableSpec) -> DataFrame:
        df = store.read(spec)
        column_profiles = [
            F.struct(
                F.lit(spec.name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(df.columns.index(field.name) + 1).alias("ordinal"),
                F.lit(df.schema[field.name].dataType.simpleString()).alias("data_type"),
                F.lit(field.required).alias("required"),
                F.lit(field.max_length).cast("int").alias("max_length"),
                F.count("*").alias("stored_rows"),
                F.count_if(F.col(field.name).isNull()).alias("null_rows"),
            )
            for field in spec.fields
        ]
        return df.agg(F.array(*column_profiles).alias("entries")).select(
            F.inline("entries")
        )

    return reduce(DataFrame.unionByName, map(profile_table, STAR_SCHEMA_TABLES))
