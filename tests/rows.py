"""Helpers for building small test DataFrames. All cities, readings and messages in the tests are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hazeline.schema import ALERTS, CITIES, READINGS, TOPIC_SCHEMA, TableSpec, ddl

START = datetime(2024, 3, 4, tzinfo=timezone.utc)

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(6,1)": pa.decimal128(6, 1),
    "decimal(8,2)": pa.decimal128(8, 2),
    "decimal(9,6)": pa.decimal128(9, 6),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START`` (a Monday at midnight UTC)."""
    return START + timedelta(**offset)


def arrow_table(schema: str | TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. Missing values default to the 1-based row number in the first column and null elsewhere."""
    if isinstance(schema, TableSpec):
        schema = ddl(schema.fields)
    columns = {}
    for name, type_name in map(str.split, schema.split(", ")):
        dtype = _TYPES[type_name]
        values = [
            row.get(name, None if columns else row_number)
            for row_number, row in enumerate(rows, 1)
        ]
        if pa.types.is_decimal(dtype):
            values = [
                None if value is None else Decimal(f"{value:.{dtype.scale}f}")
                for value in values
            ]
        columns[name] = pa.array(values, dtype)
    return pa.table(columns)


def make_df(
    spark: SparkSession, schema: str | TableSpec, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def cities(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(
        spark,
        CITIES,
        [
            {"city_name": f"City {row_number}", **row}
            for row_number, row in enumerate(rows, 1)
        ],
    )


def readings(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(
        spark, READINGS, [{"city_id": 1, "ts": START, **row} for row in rows]
    )


def alerts(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = {
        "city_id": 1,
        "ts": START,
        "pollutant": "pm25",
        "threshold": 35,
        "alert_level": "WARNING",
    }
    return make_df(spark, ALERTS, [{**defaults, **row} for row in rows])


def messages(
    spark: SparkSession, *payloads: dict | bytes | None, first_offset: int = 1
) -> DataFrame:
    """Build a DataFrame of topic records. A dict payload overrides fields of a valid default message for city 1."""
    records = []
    for offset, payload in enumerate(payloads, first_offset):
        if isinstance(payload, dict):
            payload = json.dumps(
                {"city_id": 1, "timestamp": START, **payload},
                default=datetime.isoformat,
            ).encode()
        records.append({"msg_offset": offset, "broker_ts": START, "payload": payload})
    return make_df(spark, TOPIC_SCHEMA, records)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns``, sorted by the first three columns of ``df``, with timestamps in UTC.

    Return a list of scalars for a single column, or a list of tuples otherwise.
    """
    sorted_table = df.orderBy(*df.columns[:3]).select(*columns).toArrow()
    arrays = [
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in sorted_table.columns
    ]
    return (
        arrays[0].to_pylist()
        if len(columns) == 1
        else list(zip(*(c.to_pylist() for c in arrays), strict=True))
    )
