"""Input tables, each stored as a Parquet file or directory under a common root."""

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.time import utc_day
from hazeline.schema import ALERTS, CITIES, READINGS, TOPIC_SCHEMA, TableSpec, ddl
from hazeline.sources.files import HadoopFileSystem
from hazeline.sources.warehouse import ParquetWarehouse

RESPONSE_LOG_SCHEMA = (
    "poll_id bigint, city_id bigint, polled_at timestamp, http_status int, body string"
)
ROSTER_SCHEMA = "line_id bigint, city_name string, country string, latitude double, longitude double"
RULES_SCHEMA = "rule_id bigint, rule_set string, pollutant string, threshold double"
CONDITIONS_SCHEMA = (
    "report_id bigint, city_id bigint, ts timestamp, "
    "wind decimal(6,1), rain decimal(6,1), temperature decimal(6,1), traffic int, industry int"
)

_MIRROR_TABLES = {READINGS: "mirror_air_quality", ALERTS: "mirror_alerts"}


@dataclass(frozen=True)
class Dataset:
    """A directory of ``<table>.parquet`` inputs, or a warehouse. Explicit schemas avoid a schema inference job.

    ``days`` filters readings and alerts to an inclusive UTC date range; in a warehouse, other partitions are pruned.
    """

    spark: SparkSession
    folder: str
    days: tuple[date, date] | None = None
    mirrored: TableSpec | None = None

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a star schema table."""
        date_range = self.days if spec.time_column else None
        if spec is self.mirrored or not self._is_warehouse:
            df = self._open(
                _MIRROR_TABLES[spec] if spec is self.mirrored else spec.name,
                ddl(spec.fields),
            )
            return (
                df.filter(utc_day(spec.time_column).between(*date_range))
                if date_range
                else df
            )
        warehouse = ParquetWarehouse(self.spark, self.folder)
        df = (
            warehouse.by_day(spec).filter(F.col("utc_day").between(*date_range))
            if date_range
            else warehouse.read(spec)
        )
        return df.select(*spec.columns)

    def mirror(self, spec: TableSpec) -> "Dataset":
        """Return a copy of this dataset that reads the given fact table from the mirror store."""
        return replace(self, mirrored=spec)

    @property
    def cities(self) -> DataFrame:
        return self.read(CITIES)

    @property
    def readings(self) -> DataFrame:
        return self.read(READINGS)

    @property
    def alerts(self) -> DataFrame:
        return self.read(ALERTS)

    @property
    def messages(self) -> DataFrame:
        return self._open("reading_messages", TOPIC_SCHEMA)

    @property
    def responses(self) -> DataFrame:
        return self._open("api_responses", RESPONSE_LOG_SCHEMA)

    @property
    def roster(self) -> DataFrame:
        return self._open("city_roster", ROSTER_SCHEMA)

    @property
    def rules(self) -> DataFrame:
        return self._open("alert_rules", RULES_SCHEMA)

    @property
    def conditions(self) -> DataFrame:
        return self._open("city_conditions", CONDITIONS_SCHEMA)

    @cached_property
    def _is_warehouse(self) -> bool:
        return HadoopFileSystem(self.spark, self.folder).exists(
            f"{self.folder}/{CITIES.name}/manifests"
        )

    def _open(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
