"""Strict JSON parsing on top of ``from_json``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import ColumnOrName
from hazeline.operators.layout import with_columns_evaluated_once

STRING_TAG = "s"

_END_MARKER = "_end_of_text"


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, fields: str | None = None
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, which is null unless the input is exactly one JSON object.

    The result is a struct of ``fields``, with nulls for type mismatches, or a string map if ``fields`` is omitted.
    ``from_json`` alone ignores trailing content and turns syntax errors into null fields. To detect both,
    the input is wrapped in an array that must end with a sentinel object holding the input's hash.
    """
    element_type = (
        f"struct<{fields}, {_END_MARKER} string>" if fields else "map<string, string>"
    )
    checksum = F.hash(json_col).cast("string")
    wrapped = F.concat(
        F.lit("["), json_col, F.lit(f',{{"{_END_MARKER}":"'), checksum, F.lit('"}]')
    )
    parsed = df.withColumn(
        "_pair",
        F.from_json(wrapped, f"array<{element_type}>", {"allowSingleQuotes": "false"}),
    )
    is_valid = (F.size("_pair") == 2) & (F.get("_pair", 1)[_END_MARKER] == checksum)
    return with_columns_evaluated_once(
        parsed, {output_col: F.when(is_valid, F.get("_pair", 0))}
    ).drop("_pair")


def decode_utf8(payload: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(F.col(payload).cast("string"))


def tag_strings(json_col: ColumnOrName) -> Column:
    """Prefix every JSON string and key with ``STRING_TAG``, so values parsed as text reveal their original type."""
    return F.regexp_replace(json_col, r'"((?:[^"\\]++|\\.)*+)"', f'"{STRING_TAG}$1"')
