"""Parse the poller's log of provider responses into reading messages."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.time import format_iso
from hazeline.operators.joins import lookup_join, with_city
from hazeline.operators.json import STRING_TAG, tag_strings, with_json_object
from hazeline.operators.layout import repartition_if_small, with_columns_evaluated_once
from hazeline.schema import POLLUTANTS
from hazeline.sources.topic import Topic
from hazeline.sources.workspace import cached

log = logging.getLogger(__name__)

# Maps each pollutant column to the provider's field name.
COMPONENTS = {
    "pm25": "pm2_5",
    "pm10": "pm10",
    "co": "co",
    "no2": "no2",
    "o3": "o3",
    "so2": "so2",
}

# Parse entries separately so a malformed one does not affect the others. Strings are tagged and leaf values are read
# as text, so a quoted number fails its cast. Reading `main` as a map distinguishes a null AQI from a missing key.
BODY_FIELDS = f"{STRING_TAG}list array<string>"
ENTRY_FIELDS = (
    "{0}dt string, {0}main map<string, string>, {0}components struct<{1}>".format(
        STRING_TAG,
        ", ".join(f"{STRING_TAG}{name} string" for name in COMPONENTS.values()),
    )
)
_ENTRIES_COLUMN = f"answer.{STRING_TAG}list"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

FIRST_ERROR_STATUS = 400


def parse_polls(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Parse each logged poll, adding its ``city_name``, ``reading`` and failure ``reason``, if any.

    Duplicate polls are preserved so callers can deduplicate on the few parsed columns instead of the raw body.
    """
    polls = _with_reading(_with_parsed_body(responses), F.get(_ENTRIES_COLUMN, 0))
    reason = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") >= FIRST_ERROR_STATUS, "http_error")
        .when(F.col("answer").isNull(), "bad_json")
        .when(F.zeroifnull(F.array_size(_ENTRIES_COLUMN)) == 0, "no_entry")
        .when(F.col("reading").isNull(), "bad_entry")
    )
    polls = polls.withColumn("reason", reason).drop("body", "answer")
    polls = lookup_join(
        polls, cities.select("city_id", "city_name"), ["city_id"], "poll_id", "left"
    )
    return polls.withColumn(
        "reason",
        F.coalesce("reason", F.when(F.col("city_name").isNull(), "unknown_city")),
    )


def get_failed_polls(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the distinct failed polls, each with the first failure reason that applies."""
    failed_polls = parse_polls(responses, cities).filter("reason is not null")
    return failed_polls.select(
        "poll_id", "city_id", "polled_at", "http_status", "reason"
    ).distinct()


def to_messages(polls: DataFrame) -> DataFrame:
    """Flatten each successful poll's reading into columns and add the JSON ``message`` to publish."""
    flat_readings = polls.filter("reason is null").select(
        "poll_id",
        "city_id",
        "city_name",
        format_iso("reading.ts").alias("ts_text"),
        *(f"reading.{name}" for name in ("aqi", *POLLUTANTS)),
    )
    return flat_readings.withColumn("message", encode_message())


def encode_message() -> Column:
    """Serialize a flattened reading as single-line JSON with explicit nulls."""
    fields = F.struct(
        "city_id", "city_name", F.col("ts_text").alias("timestamp"), "aqi", *POLLUTANTS
    )
    json_text = F.to_json(fields, {"ignoreNullFields": "false"})
    # to_json quotes non-finite numbers. Unquote them so consumers do not read them as strings.
    return F.regexp_replace(
        json_text, rf'(,"(?:{"|".join(POLLUTANTS)})":)"(NaN|-?Infinity)"', "$1$2"
    )


def publish(responses: DataFrame, cities: DataFrame, topic: Topic) -> dict[str, int]:
    """Send one message per successful poll to ``topic``. Failed polls are skipped, logged and counted by reason."""
    with cached(parse_polls(responses, cities).distinct()) as polls:
        skipped_counts = dict(
            polls.filter("reason is not null").groupBy("reason").count().collect()
        )
        topic.send(to_messages(polls))
    for reason, count in sorted(skipped_counts.items()):
        log.warning("skipped %d polls: %s", count, reason)
    return skipped_counts


def recover_history(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Extract readings from all entries of each response, deduplicated by city and timestamp.

    Keeps the earliest entry of the latest poll. ``entries`` is the number of candidates for that city and timestamp.
    """
    parsed = _with_parsed_body(
        responses.filter(F.col("http_status") < FIRST_ERROR_STATUS)
    )
    entries = parsed.select(
        "city_id",
        "poll_id",
        "polled_at",
        F.posexplode(_ENTRIES_COLUMN).alias("place", "entry"),
    )
    readings = (
        _with_reading(entries, F.col("entry"))
        .filter("reading is not null")
        .drop("entry")
        .distinct()
    )
    precedence = F.struct("polled_at", "poll_id", -F.col("place"), "reading")
    return (
        readings.groupBy("city_id", "reading.ts")
        .agg(F.max(precedence).alias("winner"), F.count("*").alias("entries"))
        .transform(with_city, cities, "ts")
        .select(
            "city_id",
            "ts",
            "winner.poll_id",
            *(f"winner.reading.{m}" for m in ("aqi", *POLLUTANTS)),
            "entries",
        )
    )


def _with_parsed_body(responses: DataFrame) -> DataFrame:
    tagged = with_columns_evaluated_once(
        repartition_if_small(responses, "poll_id"), {"tagged": tag_strings("body")}
    )
    return with_json_object(tagged, "answer", "tagged", BODY_FIELDS).drop("tagged")


def _with_reading(df: DataFrame, entry: Column) -> DataFrame:
    """Add a ``reading`` struct with the timestamp and measurements parsed from ``entry``.

    The struct is null if the timestamp is invalid or the ``aqi`` key or components are missing.
    Duplicate JSON keys resolve to their last value.
    """
    parsed = with_columns_evaluated_once(
        df, {"typed": F.from_json(F.when(entry.startswith("{"), entry), ENTRY_FIELDS)}
    )
    dt, main, components = (
        F.col(f"typed.{STRING_TAG}{name}") for name in ("dt", "main", "components")
    )
    aqi = F.try_element_at(
        F.filter(F.map_entries(main), lambda item: item.key == f"{STRING_TAG}aqi"),
        F.lit(-1),
    )
    epoch_seconds = dt.try_cast("bigint")
    is_valid = (
        epoch_seconds.between(*EPOCH_RANGE) & aqi.isNotNull() & components.isNotNull()
    )
    reading = F.struct(
        F.timestamp_seconds(epoch_seconds).alias("ts"),
        aqi["value"].try_cast("int").alias("aqi"),
        *(
            components[STRING_TAG + source].try_cast("double").alias(name)
            for name, source in COMPONENTS.items()
        ),
    )
    return with_columns_evaluated_once(
        parsed, {"reading": F.when(is_valid, reading)}
    ).drop("typed")
