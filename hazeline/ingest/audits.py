"""Ingestion health checks for the provider, the producers and the topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.time import period_start, seconds_between, utc_day
from hazeline.ingest.messages import (
    MESSAGE_FIELDS,
    decode,
    outcome_counts,
    validate_messages,
)
from hazeline.ingest.responses import FIRST_ERROR_STATUS
from hazeline.operators.histogram import middle_value
from hazeline.operators.joins import lookup_join
from hazeline.operators.json import (
    STRING_TAG,
    tag_strings,
    decode_utf8,
    with_json_object,
)
from hazeline.operators.layout import repartition_if_small, with_columns_evaluated_once
from hazeline.operators.ranking import with_range_block
from hazeline.operators.series import with_running_aggregates
from hazeline.operators.skew import max_group_rows
from hazeline.sources.workspace import materialize

RATE_LIMITED_STATUS = 429


def counts_per_batch(
    messages: DataFrame, cities: DataFrame, batch_seconds: int = 30
) -> DataFrame:
    """Count messages, stored readings, rejected messages and alerts per arrival-time window."""
    batch_start = period_start("broker_ts", batch_seconds).alias("batch_start")
    return (
        validate_messages(messages, cities).groupBy(batch_start).agg(*outcome_counts())
    )


def find_city_mismatches(messages: DataFrame, cities: DataFrame) -> DataFrame:
    """Find city ID and name pairs in messages that do not match the city dimension."""
    message_cities = (
        decode(messages)
        .filter("city_id is not null")
        .groupBy("city_id", F.col("city_name").alias("sent_name"))
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
    )
    city_lookup = cities.select("city_id", F.col("city_name").alias("stored_name"))
    mismatch_type = (
        F.when(F.col("stored_name").isNull(), "unknown_id")
        .when(F.col("sent_name") == F.col("stored_name"), None)
        .when(F.col("sent_name") != "", "other_name")
        .otherwise("no_name")
    )
    return (
        lookup_join(message_cities, city_lookup, ["city_id"], "sent_name", "left")
        .select(
            "city_id",
            "sent_name",
            mismatch_type.alias("finding"),
            "stored_name",
            "messages",
            "first_seen",
            "last_seen",
        )
        .filter("finding is not null")
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count top-level keys by JSON type and day to detect drift that parsing with a fixed schema would hide."""
    tagged = with_columns_evaluated_once(
        repartition_if_small(messages, "msg_offset"),
        {"tagged": tag_strings(decode_utf8("payload"))},
    )
    parsed = with_json_object(tagged, "object", "tagged")
    fields = parsed.select(
        "msg_offset", "broker_ts", F.inline(_deduplicate_entries(F.col("object")))
    )
    first_char = F.substring("value", 1, 1)
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        fields.groupBy(
            utc_day("broker_ts").alias("utc_day"),
            F.substr("key", F.lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )
        .agg(F.count("*").alias("messages"), F.min("msg_offset").alias("first_offset"))
        .withColumn("in_schema", F.col("field_name").isin(*MESSAGE_FIELDS))
    )


def lag_per_city(messages: DataFrame, late_threshold_seconds: int = 600) -> DataFrame:
    """Compute delivery lag statistics and counts of late, early and out-of-order messages per city."""
    message_lags = materialize(
        decode(messages)
        .filter("city_id is not null and ts is not null")
        .select(
            "city_id",
            "msg_offset",
            "ts",
            seconds_between("ts", "broker_ts").alias("lag"),
        )
    )
    offset_block = F.floor(F.col("msg_offset") / max_group_rows(message_lags))
    with_running_max = with_running_aggregates(
        message_lags,
        ["city_id"],
        offset_block,
        ["msg_offset"],
        {"newest": (F.max, "ts")},
    )
    counts = with_running_max.groupBy("city_id").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("lag") > late_threshold_seconds).alias("late"),
        F.count_if(F.col("lag") < 0).alias("early"),
        F.count_if(F.col("ts") < F.col("newest")).alias("out_of_order"),
    )

    # Lag cardinality is too high for a single histogram per city, so rank within blocks that widen as lag grows.
    lag_block = F.floor(F.asinh("lag") * 16)
    lag_counts = message_lags.groupBy("city_id", "lag").count()
    ranked = with_running_aggregates(
        lag_counts, ["city_id"], lag_block, ["lag"], {"below": (F.sum, "count")}
    )
    totals = message_lags.groupBy("city_id").agg(F.count("*").alias("total"))
    lag_stats = (
        lookup_join(ranked.fillna(0, ["below"]), totals, ["city_id"], "lag")
        .groupBy("city_id")
        .agg(
            F.avg(middle_value("lag")).alias("median_lag"),
            F.max("lag").alias("max_lag"),
        )
    )
    return counts.join(lag_stats, "city_id")


def find_outages(responses: DataFrame, min_polls: int = 3) -> DataFrame:
    """Find runs of at least ``min_polls`` consecutive failed polls per city, with their recovery times."""
    order_cols = ["polled_at", "poll_id"]
    polls = with_range_block(
        responses.select("city_id", *order_cols, "http_status").distinct(),
        ["city_id", *order_cols],
    )
    is_success = F.coalesce(F.col("http_status") < FIRST_ERROR_STATUS, F.lit(False))
    # Failed polls belong to the same outage if they share the same next successful poll.
    recovery_agg = {"recovery": (F.min, F.when(is_success, F.struct(*order_cols)))}
    return (
        with_running_aggregates(
            polls, ["city_id"], F.col("block"), order_cols, recovery_agg, backwards=True
        )
        .filter(~is_success)
        .groupBy("city_id", "recovery")
        .agg(
            F.min_by("poll_id", F.struct(*order_cols)).alias("first_poll_id"),
            F.min("polled_at").alias("started"),
            F.max("polled_at").alias("ended"),
            F.count("*").alias("polls"),
            F.count_if(F.col("http_status").isNull()).alias("timeouts"),
            F.count_if(F.col("http_status") == RATE_LIMITED_STATUS).alias(
                "rate_limited"
            ),
        )
        .filter(F.col("polls") >= min_polls)
        .withColumn("recovered_at", F.col("recovery.polled_at"))
        .select(
            "first_poll_id",
            "city_id",
            "started",
            "ended",
            "polls",
            "timeouts",
            "rate_limited",
            "recovered_at",
        )
    )


def _deduplicate_entries(map_col: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last value for each duplicate key."""
    keys = F.map_keys(map_col)
    entries = F.map_entries(map_col)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry.key
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )
