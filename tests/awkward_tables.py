"""Synthetic input tables covering the edge cases that the schema allows. Invalid and malformed data is intentional."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from hazeline.schema import ALERTS, CITIES, LIMITS, POLLUTANTS, READINGS, TOPIC_SCHEMA
from hazeline.sources.dataset import (
    CONDITIONS_SCHEMA,
    RESPONSE_LOG_SCHEMA,
    ROSTER_SCHEMA,
    RULES_SCHEMA,
)
from tests.rows import arrow_table, at

NAMES = [
    "Ash",
    "ash",
    " Ash ",
    "Ås",
    "Ås",
    'Q"u,o\\te',
    "Two\nlines",
    "Cr\r\nlf\r",
    "",
    "😀" * 100,
    "x" * 101,
]
COUNTRIES = ["AA", "AA", "aa", "", None, "A/B=%*", "elevenchars"]
COORDINATES = [
    *[(10.0, 20.0)] * 6,
    *[(10.0, 20.1), (10.0, 19.9), (10.2, 20.0), (10.4, 20.0), (10.6, 20.0)],
    *[(-5.0, 179.95), (-5.0, -179.95), (-5.0, 180.0), (-5.0, -180.0)],
    *[(90.0, 0.0), (90.0, 77.0), (89.9, 7.5), (89.93, -172.5), (-60.0, -7.5)],
    *[(None, 20.0), (10.0, None), (91.0, 20.0), (10.0, 181.0)],
]
VALUES = [
    None,
    -9999,
    0,
    5,
    10,
    12.34,
    12.35,
    34.99,
    35,
    35.01,
    50,
    70,
    70.01,
    100,
    100.01,
    200.01,
]
STEPS_SECONDS = [
    0,
    0.000001,
    600,
    1800,
    3600,
    3600,
    3600,
    5400,
    5400.000001,
    7200,
    7201,
    21600,
]
EPOCH = "1970-01-01 00:00:00"
FIRST, LAST = at(days=-8), at(days=9)

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"42",
    b"[]",
    b"{}",
    b"ping",
    b'"text"',
    b'{"aqi": 1',
    b'{"a": "\xff"}',
]
MALFORMED_SUFFIXES = [b" x", b"]", b",{}", b"{}"]
MALFORMED_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"list": {"a": [1]}}',
    '{"list": "[1]"}',
]
EDGE_CASE_FIELDS = {
    "city_id": [None, 0, -1, 999, "1", 1.5, True, 2**63],
    "city_name": [None, "", "Other", 5, True],
    "timestamp": [
        None,
        "",
        1709510400,
        "04/03/2024 00:00",
        "2024-02-30T00:00:00Z",
        "2024-03-04",
        EPOCH,
    ],
    "aqi": [None, "3", 2.5, 6, 2**31, [1]],
    "pm25": [
        35.004,
        0.005,
        -0.005,
        999999.994,
        999999.995,
        -1e6,
        float("nan"),
        "NaN",
        "12.5",
        True,
        {"a": 1},
    ],
    "no2": [float("inf"), "Infinity", 100.001, 200],
    "PM25": [3],
    "note": [{"tags": ['a"b', None]}, "true"],
}


def write_edge_case_tables(
    output_dir: Path, seed: int = 7, include_rows: bool = True
) -> None:
    """Write all input tables to ``output_dir``. If ``include_rows`` is false, write only their schemas."""
    rng = random.Random(seed)
    cities = _generate_cities(rng)
    readings = _readings(rng, [city["city_id"] for city in cities])
    mirror_readings = [
        {**row, "record_id": -index}
        for index, row in enumerate(rng.choices(readings, k=900))
    ]
    tables = {
        "dim_city": (CITIES, cities),
        "fact_air_quality": (READINGS, readings),
        "mirror_air_quality": (READINGS, mirror_readings),
        "fact_alerts": (ALERTS, _alerts(rng, readings)),
        "reading_messages": (TOPIC_SCHEMA, _generate_messages(rng, cities, readings)),
        "api_responses": (RESPONSE_LOG_SCHEMA, _generate_responses(rng)),
        "city_roster": (ROSTER_SCHEMA, _generate_roster(rng)),
        "alert_rules": (RULES_SCHEMA, _generate_rules(rng)),
    }
    mirror_alerts = rng.choices(tables["fact_alerts"][1], k=900)
    tables["mirror_alerts"] = ALERTS, [
        {**row, "alert_id": -index} for index, row in enumerate(mirror_alerts)
    ]
    weather_reports = [
        {**row, "wind": rng.choice(VALUES), "rain": 0}
        for row in rng.choices(readings, k=3000)
    ]
    tables["city_conditions"] = CONDITIONS_SCHEMA, weather_reports
    for name, (schema, rows) in tables.items():
        pq.write_table(
            arrow_table(schema, rows if include_rows else []),
            output_dir / f"{name}.parquet",
        )


def _generate_cities(rng: random.Random) -> list[dict]:
    return [
        {
            "city_id": city_id,
            "city_name": rng.choice(NAMES),
            "country": rng.choice(COUNTRIES),
        }
        | {"latitude": lat, "longitude": lon}
        for city_id, (lat, lon) in enumerate(COORDINATES, -1)
    ]


def _readings(rng: random.Random, city_ids: list[int]) -> list[dict]:
    """Generate readings: city 1 is a hot key, 2 is constant, 3 has none, 4 stops early, and 999 and null are orphans."""
    rows = []
    for city_id in [*city_ids, 999, None]:
        ts = FIRST
        measures = dict.fromkeys(POLLUTANTS, 40.1)
        while city_id != 3 and ts < (at(days=0) if city_id == 4 else LAST):
            if city_id != 2 and rng.random() < 0.55:
                measures = {
                    name: 999999.99 if rng.random() < 0.002 else rng.choice(VALUES)
                    for name in POLLUTANTS
                }
                measures = (
                    dict.fromkeys(POLLUTANTS) if rng.random() < 0.02 else measures
                )
            rows.append(
                {
                    "city_id": city_id,
                    "ts": ts,
                    "aqi": rng.choice([None, 0, 1, 2, 3, 4, 5, 5, 6]),
                    **measures,
                }
            )
            step = 86400 if rng.random() < 0.004 else rng.choice(STEPS_SECONDS)
            ts += timedelta(seconds=step / (6 if city_id == 1 else 1))
    rows += [rows[40]] * 200
    rows.append(
        {
            "city_id": 1,
            "ts": datetime(1969, 12, 31, 23, 59, 59, 500000, timezone.utc),
            "pm25": 80,
            "aqi": 5,
        }
    )
    rng.shuffle(rows)
    return [{**row, "record_id": 3 * index} for index, row in enumerate(rows)]


def _alerts(rng: random.Random, readings: list[dict]) -> list[dict]:
    return [
        {
            "city_id": row["city_id"],
            "ts": row["ts"] + timedelta(seconds=rng.random() < 0.03),
            "pollutant": rng.choice(
                [name] * 30 + [None, "PM25", "a name that is too long"]
            ),
            "threshold": rng.choice([limit] * 20 + [None, 0, 12.34, -1]),
            "measured_value": rng.choice([row[name]] * 20 + [None, limit]),
            "alert_level": rng.choice(
                ["WARNING"] * 6 + ["CRITICAL", "CRITICAL", "critical", None]
            ),
        }
        for row in readings
        for name, limit in LIMITS.items()
        if (row.get(name) or 0) > limit
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]


def _generate_messages(
    rng: random.Random, cities: list[dict], readings: list[dict]
) -> list[dict]:
    city_names = {city["city_id"]: city["city_name"] for city in cities}
    recent_readings = [row for row in readings if row["ts"] > at(days=7)]
    records, offset = [], 0
    for row in rng.choices(recent_readings, k=1200):
        ts = row["ts"] + timedelta(days=rng.choice([0, 1]))
        local_ts = ts.astimezone(timezone(timedelta(hours=-3.5)))
        formatted_ts = rng.choice(
            [ts.isoformat(), str(ts.replace(tzinfo=None)), local_ts.isoformat()]
        )
        fields = {
            "city_id": row["city_id"],
            "city_name": city_names.get(row["city_id"]),
            "timestamp": formatted_ts,
        }
        fields |= {
            name: row[name] for name in ("aqi", *POLLUTANTS) if rng.random() < 0.98
        }
        fields |= {
            name: rng.choice(edge_cases)
            for name, edge_cases in EDGE_CASE_FIELDS.items()
            if rng.random() < 0.06
        }
        payload = json.dumps(
            fields, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        ).encode()
        if rng.random() < 0.08:
            payload = rng.choice(
                [
                    *MALFORMED_PAYLOADS,
                    b"[%s]" % payload,
                    *(payload + suffix for suffix in MALFORMED_SUFFIXES),
                ]
            )
        offset += rng.choice([1, 1, 2, 5000])
        lag = timedelta(
            seconds=rng.choice([-5, 0, 0.25, 600, 601, 3600, 3600.001, 200000])
        )
        records.append(
            {"msg_offset": offset, "broker_ts": ts + lag, "payload": payload}
        )
    return records


def _generate_responses(rng: random.Random) -> list[dict]:
    def generate_entry() -> object:
        components = {
            name: rng.choice([*VALUES, 35.004, 1e7, "7", True])
            for name in ("pm2_5", "pm10", "no2", "nh3")
        }
        base_entry = {
            "dt": int(LAST.timestamp()) + 3600 * rng.randint(-3, 3),
            "main": {"aqi": 5},
            "components": components,
        }
        invalid_overrides = [
            *({"dt": dt} for dt in (None, "1", 1.5, 0, -1, 1709510400000)),
            *(
                {"main": main}
                for main in (None, {}, 3, {"aqi": None}, {"aqi": "2"}, {"aqi": 2.5})
            ),
            *({"components": value} for value in (None, {}, [])),
        ]
        return rng.choice(
            [base_entry] * 30
            + [base_entry | override for override in invalid_overrides]
            + [None, 7, [base_entry], json.dumps(base_entry)]
        )

    rows = []
    for poll_id in rng.sample(range(5000), 700):
        body = json.dumps(
            {"list": [generate_entry() for _ in range(rng.choice([0, 1, 1, 1, 4]))]}
        )
        rows += rng.choice([1, 1, 1, 2]) * [
            {
                "poll_id": poll_id,
                "city_id": rng.choice([1, 1, 1, 2, 3, 5, -1, 999]),
                "polled_at": LAST + timedelta(minutes=rng.randrange(60)),
                "http_status": rng.choice([200] * 6 + [399, 400, 429, 500, None]),
                "body": rng.choice(
                    [body] * 30 + [*MALFORMED_BODIES, body[:-1], body + "x"]
                ),
            }
        ]
    return rows


def _generate_roster(rng: random.Random) -> list[dict]:
    degrees = [
        None,
        float("nan"),
        10.0,
        20.0,
        1.0000005,
        -1.0000005,
        90.0,
        90.0000001,
        999.9999994,
        999.9999995,
    ]
    return [
        {
            "city_name": rng.choice([*NAMES, "New", None]),
            "country": rng.choice(COUNTRIES),
            "latitude": rng.choice(degrees),
            "longitude": rng.choice(degrees),
        }
        for _ in range(300)
    ]


def _generate_rules(rng: random.Random) -> list[dict]:
    valid_rules = [
        ("pm25", 35.0),
        ("pm25", 35.0),
        ("aqi", 3.0),
        ("so2", 12.34),
        ("co", 2.5e6),
        ("o3", 100.005),
    ]
    invalid_rules = [
        ("PM25", 1.0),
        (None, 1.0),
        ("no2", None),
        ("no2", float("nan")),
        ("no2", float("-inf")),
    ]
    return [
        {
            "rule_set": rng.choice(["a", "A", "", None]),
            "pollutant": pollutant,
            "threshold": threshold,
        }
        for pollutant, threshold in valid_rules + invalid_rules
    ]
