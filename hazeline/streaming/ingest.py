"""The main ingestion job, which loads the readings topic into the fact, alert and quarantine tables."""

import logging
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hazeline.alerts.rules import raise_alerts
from hazeline.ingest import messages
from hazeline.operators.ranking import with_row_number
from hazeline.schema import (
    ALERTS,
    CITIES,
    LIMITS,
    MEASURES,
    QUARANTINE,
    READINGS,
    TableSpec,
)
from hazeline.sources.files import HadoopFileSystem
from hazeline.sources.table import Batch
from hazeline.sources.topic import Feed
from hazeline.sources.warehouse import Warehouse, get_next_key
from hazeline.sources.workspace import cached, short_lived_stages
from hazeline.streaming.consumer import Consumer

log = logging.getLogger(__name__)

# Serial numbers are derived from offsets, including gaps, unless that would use more than this many IDs per message.
_IDS_PER_MESSAGE = 1024


class Ingest(Consumer):
    """Writes each message from ``topic`` exactly once, either as a fact with its alerts or to the quarantine table.

    Facts and alerts are written to ``primary`` and then to each of ``mirrors``. A primary failure stops the job
    and leaves the batch to be retried. A mirror failure is only logged and recorded in ``mirror_failures``.

    ``from_latest`` skips existing messages, but only when the consumer is first created. ``strict`` fails on an
    invalid message instead of quarantining it. Only one ingestion job may write to a warehouse at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Feed,
        primary: Warehouse,
        home: str,
        *,
        mirrors: Mapping[str, Warehouse] | None = None,
        limits: Mapping[str, float] = LIMITS,
        from_latest: bool = False,
        strict: bool = False,
    ):
        if not limits or limits.keys() - set(MEASURES):
            raise ValueError(f"limits must name one or more of {', '.join(MEASURES)}")
        self.topic = topic
        self.primary = primary
        self.mirrors = dict(mirrors or {})
        self.limits, self.strict = limits, strict
        self.mirror_failures: set[tuple[str, str]] = set()
        primary.create()
        self._files = HadoopFileSystem(spark, home)
        self._claims = f"{home}/checkpoint/serials"
        self._first_start = self._register(
            f"{home}/checkpoint/first_start.json", from_latest
        )
        super().__init__(home, self._first_start["name"])

    def stream(self) -> DataFrame:
        """Stream the topic from this consumer's initial start position."""
        return self.topic.stream(self._first_start["position"])

    def run(self, every: str | None = None) -> None:
        """Ingest all available data and stop, or run indefinitely if the trigger interval ``every`` is set."""
        self.start(self.stream(), every).awaitTermination()

    @short_lived_stages()
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        # Reload the city dimension for each batch so that newly added cities pass validation.
        validated_df = messages.validate_messages(batch_df, self.primary.read(CITIES))
        if self._files.exists(self._claim_path(batch)):
            validated_df = self._with_earlier_refusals(validated_df, batch_df)
        validated_df = validated_df.withColumn(
            "payload", F.when(F.col("reasons").isNotNull(), F.col("payload"))
        )
        with cached(validated_df):
            offset_bounds = F.min("msg_offset").alias("first_offset"), F.max(
                "msg_offset"
            ).alias("last_offset")
            batch_stats = validated_df.agg(
                *messages.outcome_counts(self.limits), *offset_bounds
            ).first()
            if not batch_stats.messages:
                return
            accepted_df = messages.filter_valid_messages(
                self._numbered(validated_df, batch_stats, batch)
            )
            # Write to the quarantine table first so that a replay can look up which messages were rejected.
            if batch_stats.rejected:
                self.primary.append(
                    QUARANTINE, messages.refused(validated_df, self.strict), batch
                )
            if batch_stats.readings:
                self._store(READINGS, self._facts(accepted_df), batch)
            if batch_stats.alerts:
                self._store(ALERTS, self._alerts(accepted_df), batch)
        log.info("batch %d: %s", batch.number, batch_stats.asDict())

    def _register(self, path: str, from_latest: bool) -> dict:
        """Load the consumer's name, start position and starting IDs, initializing them on the first run."""
        if not self._files.exists(path):
            start_ids = {
                spec.key: get_next_key(self.primary, spec)
                for spec in (READINGS, ALERTS)
            }
            position = self.topic.end() if from_latest else None
            self._files.create_json(
                path,
                {"name": f"ingest-{uuid4().hex}", "position": position, **start_ids},
            )
        return self._files.read_json(path)

    def _with_earlier_refusals(
        self, validated_df: DataFrame, batch_df: DataFrame
    ) -> DataFrame:
        """Keep previously quarantined messages rejected on replay, even if their city has since been added."""
        min_broker_ts = F.timestamp_micros(
            F.lit(batch_df.agg(F.unix_micros(F.min("broker_ts"))).first()[0])
        )
        quarantined_df = self.primary.read(QUARANTINE).filter(
            F.col("broker_ts") >= min_broker_ts
        )
        prior_rejections_df = quarantined_df.select(
            "msg_offset", "broker_ts", F.col("reasons").alias("earlier")
        )
        joined_df = validated_df.join(
            prior_rejections_df.dropDuplicates(["msg_offset", "broker_ts"]),
            ["msg_offset", "broker_ts"],
            "left",
        )
        return joined_df.withColumn("reasons", F.coalesce("earlier", "reasons")).drop(
            "earlier"
        )

    def _numbered(
        self, validated_df: DataFrame, batch_stats: Row, batch: Batch
    ) -> DataFrame:
        """Add a ``serial`` column that increases with the offset and across batches, and is stable on replay."""
        offset_span = batch_stats.last_offset - batch_stats.first_offset + 1
        if offset_span <= batch_stats.messages * _IDS_PER_MESSAGE:
            return validated_df.withColumn(
                "serial",
                F.col("msg_offset")
                - batch_stats.first_offset
                + self._claim(batch, offset_span),
            )
        ranked_df = with_row_number(validated_df, ["msg_offset"], "serial")
        return ranked_df.withColumn(
            "serial", F.col("serial") - 1 + self._claim(batch, batch_stats.messages)
        )

    def _claim(self, batch: Batch, count: int) -> int:
        """Reserve ``count`` serial numbers for the batch before it writes any data, and return the first."""
        path = self._claim_path(batch)
        if not self._files.exists(path):
            previous_paths = [
                f"{self._claims}/{name}" for name in self._files.names(self._claims)
            ]
            start = (
                self._files.read_json(previous_paths[-1])["end"]
                if previous_paths
                else 0
            )
            self._files.create_json(path, {"start": start, "end": start + count})
            for previous_path in previous_paths:
                self._files.release(previous_path)
        return self._files.read_json(path)["start"]

    def _claim_path(self, batch: Batch) -> str:
        return f"{self._claims}/{batch.number:012d}.json"

    def _facts(self, accepted_df: DataFrame) -> DataFrame:
        record_id = F.col("serial") + self._first_start[READINGS.key]
        return (
            messages.round_pollutants(accepted_df)
            .withColumn(READINGS.key, record_id)
            .select(*READINGS.columns, "msg_offset")
        )

    def _alerts(self, accepted_df: DataFrame) -> DataFrame:
        rule_index = F.array_position(F.lit(list(MEASURES)), F.col("rule_name")) - 1
        alert_id = (
            F.col("serial") * len(MEASURES) + rule_index + self._first_start[ALERTS.key]
        )
        alerts_df = raise_alerts(accepted_df, self.limits).withColumn(
            ALERTS.key, alert_id
        )
        return alerts_df.select(*ALERTS.columns, "msg_offset", "rule_name")

    def _store(self, spec: TableSpec, df: DataFrame, batch: Batch) -> None:
        self.primary.append(spec, df, batch)
        for name, mirror in self.mirrors.items():
            try:
                mirror.append(spec, df, batch)
            except Exception as error:
                self.mirror_failures.add((name, spec.name))
                log.warning(
                    "mirror %s refused %s of batch %d: %.300s",
                    name,
                    spec.name,
                    batch.number,
                    error,
                )
