"""Measures, alert thresholds and warehouse table schemas."""

from dataclasses import dataclass
from types import MappingProxyType

POLLUTANTS = ("pm25", "pm10", "co", "no2", "o3", "so2")
MEASURES = (*POLLUTANTS, "aqi")

# A reading triggers an alert when strictly above these limits: micrograms per cubic metre for pollutants, 1 to 5 for AQI.
POLLUTANT_LIMITS = MappingProxyType({"pm25": 35, "pm10": 50, "no2": 100})
LIMITS = MappingProxyType({**POLLUTANT_LIMITS, "aqi": 4})

WARNING = "WARNING"
CRITICAL = "CRITICAL"

CONCENTRATION_TYPE = "decimal(8,2)"
COORDINATE_TYPE = "decimal(9,6)"
MEASURE_TYPE = "decimal(12,2)"

MEASURES_SCHEMA = (
    ", ".join(f"{name} {CONCENTRATION_TYPE}" for name in POLLUTANTS) + ", aqi int"
)
TOPIC_SCHEMA = "msg_offset bigint, broker_ts timestamp, payload binary"


@dataclass(frozen=True)
class Field:
    """A column and its constraints."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None


def ddl(fields: tuple[Field, ...]) -> str:
    """Format ``fields`` as a Spark DDL schema string."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. The first field is the primary key; ``lineage`` links rows to their source message."""

    name: str
    fields: tuple[Field, ...]
    lineage: tuple[Field, ...] = ()
    time_column: str | None = None
    refers_to_city: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ddl(self.fields + self.lineage)


CITIES = TableSpec(
    "dim_city",
    (
        Field("city_id", "bigint", required=True),
        Field("city_name", "string", required=True, max_length=100),
        Field("country", "string", max_length=10),
        Field("latitude", COORDINATE_TYPE),
        Field("longitude", COORDINATE_TYPE),
    ),
)

READINGS = TableSpec(
    "fact_air_quality",
    (
        Field("record_id", "bigint", required=True),
        Field("city_id", "bigint"),
        Field("ts", "timestamp", required=True),
        *(Field(name, CONCENTRATION_TYPE) for name in POLLUTANTS),
        Field("aqi", "int"),
    ),
    lineage=(Field("msg_offset", "bigint"),),
    time_column="ts",
    refers_to_city=True,
)

ALERTS = TableSpec(
    "fact_alerts",
    (
        Field("alert_id", "bigint", required=True),
        Field("city_id", "bigint"),
        Field("ts", "timestamp", required=True),
        Field("pollutant", "string", max_length=20),
        Field("threshold", CONCENTRATION_TYPE),
        Field("measured_value", CONCENTRATION_TYPE),
        Field("alert_level", "string", max_length=20),
    ),
    lineage=(Field("msg_offset", "bigint"), Field("rule_name", "string")),
    time_column="ts",
    refers_to_city=True,
)

QUARANTINE = TableSpec(
    "quarantine",
    (
        Field("msg_offset", "bigint", required=True),
        Field("broker_ts", "timestamp", required=True),
        Field("city_id", "bigint"),
        Field("reasons", "string", required=True),
        Field("payload", "binary"),
    ),
    time_column="broker_ts",
)

STAR_SCHEMA_TABLES = (CITIES, READINGS, ALERTS)
