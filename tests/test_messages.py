"""Tests for message decoding, validation, publishing and alert rules. The malformed payloads are synthetic."""

import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hazeline.alerts.rules import backfill_alerts, raise_alerts
from hazeline.ingest import audits, queries, responses
from hazeline.ingest.messages import (
    InvalidMessagesError,
    filter_valid_messages,
    decode,
    refused,
    round_pollutants,
    validate_messages,
)
from hazeline.schema import POLLUTANTS
from hazeline.sources.dataset import RESPONSE_LOG_SCHEMA, RULES_SCHEMA
from hazeline.sources.table import Table, text_partition_label
from hazeline.sources.topic import FolderTopic, from_kafka_records, to_kafka_records
from tests.comparison import assert_matches_definition
from tests.rows import START, at, cities, make_df, messages, readings, values


def test_timestamps_are_parsed_as_instants(spark):
    expected = {
        "2024-03-04T05:00:00+00:00": at(hours=5),
        "2024-03-04 05:00:00": at(hours=5),
        "2024-03-04T05:00Z": at(hours=5),
        "2024-03-04T05:00:00,25Z": at(hours=5, milliseconds=250),
        "2024-03-04T05:30:00+0530": START,
        "2024-03-03T21:00:00-03": START,
        "2024-03-10T02:30:00": at(days=6, hours=2.5),
        "2023-02-29T00:00:00Z": None,
        "2024-03-04T25:00:00Z": None,
        "2024-03-04T05:00:00 Europe/Paris": None,
        "2024-03-04T05:00:00Z\n": None,
        "2024-3-4 5:00:00": None,
        "now": None,
    }
    assert values(
        decode(messages(spark, *({"timestamp": text} for text in expected))), "ts"
    ) == [*expected.values()]


def test_payload_must_be_single_valid_json_object(spark):
    valid = [
        b"{}",
        b' \n{"aqi": 1}\n ',
        b'{"aqi": "x", "pm25": {"a": [1]}}',
        b'{"_end_of_text": 1}',
    ]
    malformed = [
        b"{'aqi': 1}",
        b'{"aqi": 1,}',
        b'{"aqi": 01}',
        b'{"a": "\\q"}',
        b'{"a": "\t"}',
    ]
    malformed.append(b'{},{"_end_of_text":"1"}]')
    assert (
        values(decode(messages(spark, *valid, *malformed)), "malformed")
        == [False] * 4 + [True] * 6
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    payload = {
        "city_id": 1.0,
        "city_name": ["a"],
        "pm25": "NaN",
        "pm10": math.inf,
        "co": 3,
        "no2": [1],
        "aqi": 2,
    }
    decoded_df = decode(messages(spark, payload, b'{"aqi": 1, "aqi": 2}'))
    assert values(
        decoded_df, "city_id", "city_name", "pm25", "pm10", "co", "no2", "aqi"
    ) == [
        (None, '["a"]', None, math.inf, 3.0, None, 2),
        (None, None, None, None, None, None, 2),
    ]


def test_numeric_type_check_uses_only_top_level_field(spark):
    nested = b'{"pm25":NaN,"units":{"pm25":"ug/m3"}}'
    escaped = b'{"pm2\\u0035": "N\\u0061N", "a:": 1, "co": -Infinity}'
    (unquoted, _), quoted = values(
        decode(messages(spark, nested, escaped)), "pm25", "co"
    )
    assert math.isnan(unquoted) and quoted == (None, -math.inf)


def test_rounds_decimal_literals_half_away_from_zero(spark):
    messages_df = messages(
        spark,
        *({"pm25": value} for value in (1.005, -1.005, 2.675, 999999.994, 999999.995)),
    )
    rounded_df = round_pollutants(
        filter_valid_messages(validate_messages(messages_df, cities(spark, {})))
    )
    assert values(rounded_df, "pm25") == [
        Decimal(text) for text in ("1.01", "-1.01", "2.68", "999999.99")
    ]


def test_rejected_messages_list_all_reasons_and_keep_payload(spark):
    payload = b'{"city_id": 9, "co": NaN}'
    validated_df = validate_messages(
        messages(spark, {"city_id": None}, payload), cities(spark, {})
    )
    assert values(refused(validated_df), "reasons", "payload") == [
        ("bad_time,unknown_city,overflow", payload)
    ]
    with pytest.raises(InvalidMessagesError, match="offset 2"):
        refused(validated_df, strict=True)


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    drift_df = audits.detect_schema_drift(
        messages(spark, b'{"a": 1, "b": {"c": 1, "c": 2}, "a": "\\"[", "": NaN}')
    )
    assert values(drift_df, "field_name", "json_type") == [
        ("", "number"),
        ("a", "string"),
        ("b", "object"),
    ]


def test_thresholds_are_exclusive_and_apply_before_rounding(spark):
    expected_levels = {
        ("pm25", 35): None,
        ("pm25", 35.004): "WARNING",
        ("pm25", 70): "WARNING",
        ("pm25", 70.001): "CRITICAL",
        ("pm10", 50): None,
        ("pm10", 100.01): "CRITICAL",
        ("no2", 200): "WARNING",
        ("co", 99999): None,
        ("aqi", 4): None,
        ("aqi", 5): "CRITICAL",
        ("aqi", 6): "WARNING",
    }
    alerts_df = raise_alerts(
        decode(messages(spark, *({name: value} for name, value in expected_levels)))
    )
    assert values(alerts_df, "pollutant", "measured_value", "alert_level") == [
        (name, Decimal(f"{value:.2f}"), level)
        for (name, value), level in expected_levels.items()
        if level
    ]


def test_alerts_without_valid_city_have_null_rule_columns(spark):
    messages_df = messages(
        spark, *({"city_id": city_id, "pm25": 80} for city_id in (None, -1, 0))
    )
    assert values(raise_alerts(decode(messages_df)), "pollutant", "threshold") == [
        (None, None),
        (None, None),
        ("pm25", 35),
    ]


def test_backfill_overwrites_only_specified_rule_sets(spark, tmp_path):
    def make_rules(*rows):
        return make_df(
            spark,
            RULES_SCHEMA,
            [{"rule_set": s, "pollutant": "pm25", "threshold": t} for s, t in rows],
        )

    history_df = readings(spark, {"pm25": 40})
    target = Table(spark, str(tmp_path), text_partition_label("rule_set"))
    backfill_alerts(history_df, make_rules(("a/b", 10), (None, 20), ("", 30)), target)
    skipped_df = backfill_alerts(
        history_df, make_rules(("a/b", 50), ("", 35), ("", None)), target
    )
    assert values(
        target.read().select("threshold", "rule_set"), "rule_set", "threshold"
    ) == [(None, 20), ("", 35)]
    assert values(skipped_df, "rule_id", "problem") == [(3, "bad_threshold")]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_published_messages_match_successful_polls(spark, tables, request):
    dataset = request.getfixturevalue(tables)
    published_df = queries.publish_readings(spark, dataset.folder)
    assert_matches_definition(
        published_df.drop("message"), "good_polls", dataset.folder
    )
    keys = ["city_id", "city_name", "timestamp", "aqi", *POLLUTANTS]
    for row in published_df.withColumnRenamed("ts_text", "timestamp").collect():
        assert list(json.loads(row.message).items()) == [
            (key, row[key]) for key in keys
        ]
        assert "\n" not in row.message


def test_incremental_publish_appends_only_new_polls(spark, tmp_path):
    body = '{"list": [{"dt": -62135596800, "main": {"aqi": 1}, "components": {"co": 1e999}}]}'
    poll = {"city_id": 1, "polled_at": START, "http_status": 200, "body": body}
    log_df = make_df(
        spark, RESPONSE_LOG_SCHEMA, [poll, poll | {"http_status": 503}, poll]
    )
    topic = FolderTopic(spark, str(tmp_path))
    responses.publish(log_df.filter("poll_id = 1"), cities(spark, {}), topic)
    assert responses.publish(log_df, cities(spark, {}), topic) == {"http_error": 1}
    assert values(decode(topic.read()), "msg_offset", "co") == [
        (1, math.inf),
        (3, math.inf),
    ]
    assert b'"0001-01-01T00:00:00+00:00"' in topic.read().first().payload


def test_out_of_range_timestamp_fails_poll_without_failing_job(spark):
    entry = '{"list": [{"dt": %d, "main": {"aqi": 1, "aqi": 2}, "components": {}}]}'
    poll = {"city_id": 1, "polled_at": START, "http_status": 200}
    timestamps = (253402300799, 253402300800, 2**62, -(2**70))
    log_df = make_df(
        spark, RESPONSE_LOG_SCHEMA, [poll | {"body": entry % dt} for dt in timestamps]
    )
    failed_df = responses.get_failed_polls(log_df, cities(spark, {}))
    assert values(failed_df, "poll_id", "reason") == [
        (2, "bad_entry"),
        (3, "bad_entry"),
        (4, "bad_entry"),
    ]


def test_invalid_later_entry_does_not_affect_poll_or_other_entries(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    entry = '{"dt": %d, "main": {"aqi": 1, "aqi": 2}, "components": {"co": {"x": 1, "x": 2}, "o3": 0.1}}'
    body = f'{{"list": [{entry % 1}, {{"x": 1, "x": 2}}, {entry % 2}]}}'
    log_df = make_df(
        spark,
        RESPONSE_LOG_SCHEMA,
        [{"city_id": 1, "polled_at": START, "http_status": 200, "body": body}],
    )
    assert responses.get_failed_polls(log_df, cities(spark, {})).isEmpty()
    assert (
        values(responses.recover_history(log_df, cities(spark, {})), "aqi", "co", "o3")
        == [(2, None, 0.1)] * 2
    )


def test_versions_of_same_reading_share_kafka_key(spark):
    rows = [
        {"city_id": 1, "ts_text": text, "message": "{}"}
        for text in ("noon", "noon", "dusk")
    ]
    records_df = to_kafka_records(
        make_df(
            spark,
            "poll_id bigint, city_id bigint, ts_text string, message string",
            rows,
        )
    )
    assert values(records_df, "key") == ["1@dusk", "1@noon", "1@noon"]


def test_kafka_records_get_distinct_offsets_across_partitions(spark):
    base_df = spark.range(4).withColumn("value", F.lit("{}"))
    id_col = F.col("id")
    records_df = base_df.withColumns(
        {
            "partition": id_col % 2,
            "offset": F.floor(id_col / 2),
            "timestamp": F.lit(START),
        }
    )
    assert from_kafka_records(records_df).select("msg_offset").distinct().count() == 4
