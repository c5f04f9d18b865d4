"""Reprocess quarantined messages once the cause of their rejection is fixed. Pause ingestion while doing so."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.alerts.rules import raise_alerts
from hazeline.functions.columns import any_of
from hazeline.ingest import messages
from hazeline.operators.ranking import with_sequential_id
from hazeline.schema import ALERTS, CITIES, LIMITS, QUARANTINE, READINGS, TableSpec
from hazeline.sources.warehouse import ParquetWarehouse
from hazeline.sources.workspace import materialize
from hazeline.warehouse.constraints import field_checks
from hazeline.warehouse.history import get_id_floor


def register_unknown_cities(warehouse: ParquetWarehouse) -> None:
    """Insert a city for each positive id found in messages rejected only as ``unknown_city``.

    Each city gets its most frequent valid name, with ties broken by lowest offset. Country and coordinates stay null.
    """
    decoded_df = messages.decode(
        _as_messages(
            warehouse.read(QUARANTINE).filter(
                "reasons = 'unknown_city' and city_id > 0"
            )
        )
    )
    valid_df = decoded_df.filter(
        (F.col("city_name") != "") & ~any_of(field_checks(CITIES.fields[:2]).values())
    )
    name_ranks_df = valid_df.groupBy("city_id", "city_name").agg(
        F.struct(-F.count("*"), F.min("msg_offset")).alias("standing")
    )
    cities_df = name_ranks_df.groupBy("city_id").agg(
        F.min_by("city_name", "standing").alias("city_name")
    )
    warehouse.append(
        CITIES, cities_df.join(warehouse.read(CITIES), "city_id", "left_anti")
    )


def replay(warehouse: ParquetWarehouse, limits: Mapping[str, float] = LIMITS) -> None:
    """Load facts and alerts for messages that now pass validation, and update the rejection reasons of the rest.

    Only missing rows are appended and the quarantine is rewritten last, so an interrupted run is safe to retry.
    """

    def reprocess_messages(quarantined_df: DataFrame) -> DataFrame:
        validated_df = materialize(
            messages.validate_messages(
                _as_messages(quarantined_df), warehouse.read(CITIES)
            )
        )
        _append_missing(
            warehouse,
            READINGS,
            messages.round_pollutants(messages.filter_valid_messages(validated_df)),
        )
        _append_missing(
            warehouse,
            ALERTS,
            raise_alerts(messages.filter_valid_messages(validated_df), limits),
        )
        return messages.refused(validated_df)

    warehouse.table(QUARANTINE).update(reprocess_messages)


def get_replay_outcomes(
    warehouse: ParquetWarehouse, rejected_df: DataFrame
) -> DataFrame:
    """Return the recovery status, alert count and remaining rejection reasons per ``msg_offset`` and ``city_id``."""
    facts_df = _read_recovered_rows(warehouse, READINGS).join(
        warehouse.read(CITIES), "city_id"
    )
    alert_counts_df = (
        _read_recovered_rows(warehouse, ALERTS).groupBy("msg_offset").count()
    )
    return (
        rejected_df.join(
            warehouse.read(QUARANTINE).select("msg_offset", "reasons"),
            "msg_offset",
            "left",
        )
        .join(
            facts_df.select("msg_offset", "city_name", "ts", "pm25"),
            "msg_offset",
            "left",
        )
        .join(alert_counts_df, "msg_offset", "left")
        .withColumns(
            {
                "recovered": F.col("ts").isNotNull(),
                "alerts": F.zeroifnull("count").cast("int"),
            }
        )
        .select(
            "msg_offset",
            "city_id",
            "recovered",
            "reasons",
            "city_name",
            "ts",
            "pm25",
            "alerts",
        )
    )


def _as_messages(quarantined_df: DataFrame) -> DataFrame:
    return quarantined_df.select("msg_offset", "broker_ts", "payload")


def _append_missing(
    warehouse: ParquetWarehouse, spec: TableSpec, df: DataFrame
) -> None:
    join_keys = ["city_id", "ts", *(field.name for field in spec.lineage)]
    new_df = with_sequential_id(
        df.join(_read_recovered_rows(warehouse, spec), join_keys, "left_anti"), "serial"
    )
    warehouse.append(
        spec,
        new_df.withColumn(
            spec.key,
            get_id_floor(_read_recovered_rows(warehouse, spec), spec) - F.col("serial"),
        ),
    )


def _read_recovered_rows(warehouse: ParquetWarehouse, spec: TableSpec) -> DataFrame:
    """Read recovered rows by their negative ids, which ingestion never assigns and which allow file skipping."""
    return warehouse.read(spec).filter(F.col(spec.key) < 0)
