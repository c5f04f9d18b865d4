"""Decode topic messages and validate them against the warehouse constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.alerts.rules import violated_rule_count
from hazeline.functions.columns import any_of, reasons
from hazeline.functions.time import parse_iso
from hazeline.operators.joins import with_city_known
from hazeline.operators.json import decode_utf8, with_json_object
from hazeline.operators.layout import repartition_if_small, with_columns_evaluated_once
from hazeline.schema import CONCENTRATION_TYPE, LIMITS, POLLUTANTS, QUARANTINE

MESSAGE_FIELDS = {
    "city_id": "bigint",
    "city_name": "string",
    "timestamp": "string",
    "aqi": "int",
    **dict.fromkeys(POLLUTANTS, "double"),
}

# The smallest magnitude that overflows DECIMAL(8,2) after rounding. NaN compares greater than this value.
OVERFLOW_THRESHOLD = 999_999.995


class InvalidMessagesError(ValueError):
    """Raised in strict mode when a message fails validation."""


def decode(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into typed, unrounded columns and add a ``malformed`` flag.

    Invalid input never drops rows or raises. Missing or mistyped fields are null, and all fields are null if the
    payload is not a single UTF-8 JSON object.
    """
    if not messages.isStreaming:
        messages = repartition_if_small(messages, "msg_offset")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MESSAGE_FIELDS.items()
    )
    parsed = with_json_object(
        messages.withColumn("text", decode_utf8("payload")), "sent", "text", schema
    )
    fields = {
        "malformed": F.col("sent").isNull(),
        "city_id": F.col("sent.city_id"),
        "city_name": F.col("sent.city_name"),
        "ts": parse_iso("sent.timestamp"),
        "aqi": F.col("sent.aqi"),
        **{name: F.col("bare")[name] for name in POLLUTANTS},
    }
    return with_columns_evaluated_once(
        parsed.withColumn("bare", _numeric_pollutants()), fields
    ).drop("text", "sent", "bare")


def validate_messages(messages: DataFrame, cities: DataFrame) -> DataFrame:
    """Decode messages and add a ``reasons`` column listing validation failures, or null for valid messages."""
    decoded = with_city_known(decode(messages), cities, "msg_offset")
    rejection_reasons = reasons(
        {
            "bad_time": F.col("ts").isNull(),
            "unknown_city": F.col("city_id").isNotNull() & ~F.col("city_known"),
            "overflow": any_of(
                F.abs(name) >= OVERFLOW_THRESHOLD for name in POLLUTANTS
            ),
        }
    )
    return decoded.withColumn(
        "reasons", F.when(F.col("malformed"), "malformed").otherwise(rejection_reasons)
    ).drop("malformed", "city_known", "city_name")


def filter_valid_messages(validated: DataFrame) -> DataFrame:
    """Return valid messages, leaving measures unrounded as required by the alert rules."""
    return validated.filter("reasons is null").drop("reasons", "payload")


def round_pollutants(readings: DataFrame) -> DataFrame:
    """Cast pollutants to the storage type, rounding their decimal representation to two places, half away from zero."""
    return readings.withColumns(
        {name: F.col(name).try_cast(CONCENTRATION_TYPE) for name in POLLUTANTS}
    )


def extract_city_readings(messages: DataFrame, cities: DataFrame) -> DataFrame:
    """Extract valid readings for known cities from ``messages``, rounded to warehouse precision."""
    return round_pollutants(
        filter_valid_messages(validate_messages(messages, cities))
    ).filter("city_id is not null")


def refused(validated: DataFrame, strict: bool = False) -> DataFrame:
    """Return rejected messages as quarantine rows with their raw payloads. In ``strict`` mode, raise if any exist."""
    rejected = validated.filter("reasons is not null").select(*QUARANTINE.columns)
    if strict and (example := rejected.select("msg_offset", "reasons").first()):
        raise InvalidMessagesError(
            f"the message at offset {example.msg_offset} is refused: {example.reasons}"
        )
    return rejected


def outcome_counts(limits: Mapping[str, float] = LIMITS) -> list[Column]:
    """Build aggregates over validated messages: total, stored, rejected and alert counts."""
    is_valid = F.col("reasons").isNull()
    return [
        F.count("*").alias("messages"),
        F.count_if(is_valid).alias("readings"),
        F.count_if(~is_valid).alias("rejected"),
        F.zeroifnull(F.sum(F.when(is_valid, violated_rule_count(limits)))).alias(
            "alerts"
        ),
    ]


def _numeric_pollutants() -> Column:
    """Return a struct of pollutant values, keeping only those sent as JSON numbers.

    ``from_json`` also parses the strings "NaN" and "Infinity" as numbers. The rare messages with non-finite values
    are reparsed with a space prepended to every string value, which prevents that coercion.
    """
    parsed_values = [F.col("sent")[name].alias(name) for name in POLLUTANTS]
    padded_json = F.regexp_replace("text", r':\s*"', ':" ')
    reparsed = F.from_json(
        padded_json, ", ".join(f"{name} double" for name in POLLUTANTS)
    )
    return F.when(
        any_of(F.abs(value) >= float("inf") for value in parsed_values), reparsed
    ).otherwise(F.struct(*parsed_values))
