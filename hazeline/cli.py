"""The command line.

A WAREHOUSE is a folder or a ``jdbc:`` URL, whose login may come from the variables HAZELINE_DB_USER and
HAZELINE_DB_PASSWORD. A TOPIC is a folder or ``kafka://host:port/name``.
"""

import logging
import os
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hazeline.catalog import discover_queries
from hazeline.dashboard.refresh import Dashboard
from hazeline.dashboard.served import served_panels
from hazeline.ingest import responses
from hazeline.plans.pipeline import run_pipeline
from hazeline.schema import ALERTS, CITIES, LIMITS, READINGS
from hazeline.session import build_session
from hazeline.sources.database import JdbcWarehouse
from hazeline.sources.dataset import RESPONSE_LOG_SCHEMA, ROSTER_SCHEMA, Dataset
from hazeline.sources.table import Table
from hazeline.sources.topic import (
    BATCH_BYTES,
    BATCH_MESSAGES,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from hazeline.sources.warehouse import FactLogs, ParquetWarehouse, Warehouse
from hazeline.sources.workspace import create_workspace
from hazeline.streaming import alerts, readings, spells
from hazeline.streaming.ingest import Ingest
from hazeline.warehouse import cities, history, quarantine, serving, setup, sharing
from hazeline.warehouse.rollups import Retention

log = logging.getLogger(__name__)

VIEWS = {
    "latest": readings.LatestReadings,
    "hourly-means": readings.HourlyMeans,
    "advisories": readings.HealthAdvisories,
    "unique-readings": readings.UniqueReadings,
}

# Each view of the stored facts, and the table that it follows.
FACT_VIEWS = {
    "incidents": (spells.AlertIncidents, ALERTS),
    "top-sources": (alerts.TopAlertSources, ALERTS),
    "alert-context": (alerts.AlertContext, ALERTS),
    "reporting-gaps": (spells.ReportingGaps, READINGS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:28}{function.__doc__}")
    else:
        args.run(build_session(args.master), args)


def init(spark: SparkSession, args: Namespace) -> None:
    """create the warehouse's tables if they are absent"""
    _open_warehouse(spark, args.warehouse).create()


def load(spark: SparkSession, args: Namespace) -> None:
    """load existing history into a warehouse, under its constraints"""
    warehouse = _open_warehouse(spark, args.warehouse)
    given = Dataset(spark, args.history)
    if isinstance(warehouse, JdbcWarehouse):
        refused = args.refused or create_workspace(spark, "load-refused")
        serving.load_database(warehouse, given, refused)
        log.info("refused rows are in %s", refused)
    else:
        setup.initialise(warehouse, given)


def seed(spark: SparkSession, args: Namespace) -> None:
    """add the new cities of a roster to the dimension"""
    roster = (
        spark.read.schema(ROSTER_SCHEMA).parquet(args.roster)
        if args.roster
        else cities.build_seed_roster(spark)
    )
    refused = Table(spark, args.refused or create_workspace(spark, "roster-refused"))
    cities.seed(_open_warehouse(spark, args.warehouse), roster, refused).groupBy(
        "outcome"
    ).count().show()
    log.info("rejected lines are in %s", refused.path)


def publish(spark: SparkSession, args: Namespace) -> None:
    """turn a log of provider responses into messages on the topic"""
    known = _open_warehouse(spark, args.warehouse).read(CITIES)
    responses.publish(
        _read_poll_log(spark, args.responses), known, _open_topic(spark, args)
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """stream the topic into facts, alerts and the quarantine"""
    mirrors = {
        str(number): _open_warehouse(spark, place)
        for number, place in enumerate(args.mirror, 1)
    }
    if args.fact_logs:
        mirrors["logs"] = FactLogs(spark, args.fact_logs)
    job = Ingest(
        spark,
        _open_topic(spark, args),
        _open_warehouse(spark, args.warehouse),
        args.home,
        mirrors=mirrors,
        limits={**LIMITS, **dict(args.limit)},
        from_latest=args.from_latest,
        strict=args.strict,
    )
    job.run(_trigger_interval(args))


def view(spark: SparkSession, args: Namespace) -> None:
    """keep a live view of the topic current"""
    job = VIEWS[args.name](spark, args.home, _open_warehouse(spark, args.warehouse))
    job.start(
        _open_topic(spark, args).stream(), _trigger_interval(args)
    ).awaitTermination()
    job.read().show(truncate=False)


def watch(spark: SparkSession, args: Namespace) -> None:
    """keep a live view of the ingest's fact logs current"""
    logs, (view_type, followed) = (
        FactLogs(spark, args.fact_logs, args.batch_bytes),
        FACT_VIEWS[args.name],
    )
    job = view_type(spark, args.home)
    stream = logs.log(followed).stream()
    if view_type is alerts.AlertContext:
        stream = job.combine(stream, logs.log(READINGS).stream())
    job.start(stream, _trigger_interval(args)).awaitTermination()
    job.read().show(truncate=False)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """write the dashboard's panels, from the mirror if one is given"""
    board = Dashboard(spark, args.out)
    while True:
        board.refresh(
            _open_warehouse(spark, args.warehouse),
            args.mirror and _open_warehouse(spark, args.mirror),
        )
        if args.once:
            return
        time.sleep(args.every)


def panels(spark: SparkSession, args: Namespace) -> None:
    """ask a loaded database for the city cards and the newest readings and alerts"""
    _write_or_show(served_panels(_open_jdbc_warehouse(spark, args.database)), args.out)


def pipeline(spark: SparkSession, args: Namespace) -> None:
    """publish a response log, ingest it and show each city's current air"""
    topic = _open_topic(spark, args)
    warehouse = _open_warehouse(spark, args.warehouse)
    run_pipeline(
        _read_poll_log(spark, args.responses), topic, warehouse, args.home
    ).show(truncate=False)


def compact(spark: SparkSession, args: Namespace) -> None:
    """rewrite a warehouse folder's readings without copies and small files"""
    history.compact(ParquetWarehouse(spark, args.warehouse).table(READINGS), args.day)


def merge_files(spark: SparkSession, args: Namespace) -> None:
    """merge the small files of any stored table, leaving its rows as they are"""
    Table(spark, args.table).compact(args.partition)


def replay(spark: SparkSession, args: Namespace) -> None:
    """store the quarantined messages of a warehouse folder that are acceptable by now"""
    warehouse = ParquetWarehouse(spark, args.warehouse)
    if args.register:
        quarantine.register_unknown_cities(warehouse)
    quarantine.replay(warehouse, {**LIMITS, **dict(args.limit)})


def expire(spark: SparkSession, args: Namespace) -> None:
    """fold a warehouse folder's old readings into its hourly archive"""
    Retention(ParquetWarehouse(spark, args.warehouse)).expire(
        args.keep_days, args.today
    )


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """append the cities, readings and alerts that a mirror missed"""
    primary = _open_warehouse(spark, args.warehouse)
    mirror = _open_warehouse(spark, args.mirror)
    sharing.copy_new_cities(primary, mirror)
    for spec in (READINGS, ALERTS):
        found = history.backfill_mirror(primary.read(spec), mirror, spec)
        missing, surplus = (
            found.groupBy().sum("missing_rows", "surplus_rows").fillna(0).first()
        )
        log.info(
            "%s: appended %d missing rows, left %d surplus rows",
            spec.name,
            missing,
            surplus,
        )


def copy(spark: SparkSession, args: Namespace) -> None:
    """append the star schema to another warehouse, such as a serving database"""
    sharing.copy_star(
        _open_warehouse(spark, args.warehouse), _open_warehouse(spark, args.to)
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """publish the reading history as CSV files per country"""
    warehouse = _open_warehouse(spark, args.warehouse)
    sharing.export_csv(warehouse.read(READINGS), warehouse.read(CITIES), args.out)


def folders(spark: SparkSession, args: Namespace) -> None:
    """print the folders that make up a stored table, or those it no longer uses"""
    table = Table(spark, args.table)
    print(*(table.unused_folders() if args.unused else table.live_folders()), sep="\n")


def query(spark: SparkSession, args: Namespace) -> None:
    """run a named query on a warehouse folder or a folder of Parquet tables"""
    _write_or_show(discover_queries()[args.name](spark, args.data), args.out)


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hazeline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the named queries")

    def command(run: Callable, *places: str, repeats: bool = False) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(
            run=run, batch_bytes=BATCH_BYTES, batch_messages=BATCH_MESSAGES
        )
        for place in places:
            options.add_argument(f"--{place}", required=True)
        if repeats:
            options.add_argument(
                "--every", type=int, default=30, metavar="SECONDS", help="default: 30"
            )
            options.add_argument(
                "--once", action="store_true", help="do what is pending, then stop"
            )
        if repeats and "home" in places:
            options.add_argument(
                "--batch-bytes",
                type=int,
                help="the most that one batch takes from a folder",
            )
            options.add_argument(
                "--batch-messages",
                type=int,
                help="the most that one batch takes from Kafka",
            )
        return options

    command(init, "warehouse")
    command(load, "warehouse", "history").add_argument(
        "--refused", help="where to keep what a database would refuse"
    )
    options = command(seed, "warehouse")
    options.add_argument(
        "--roster", help="Parquet roster; default: five starter cities"
    )
    options.add_argument("--refused", help="where to keep rejected lines")
    command(publish, "responses", "warehouse", "topic")
    options = command(ingest, "topic", "warehouse", "home", repeats=True)
    options.add_argument("--mirror", action="append", default=[], metavar="WAREHOUSE")
    options.add_argument(
        "--fact-logs",
        metavar="FOLDER",
        help="also log facts and alerts there, for 'watch'",
    )
    options.add_argument(
        "--limit", action="append", default=[], type=_limit, metavar="MEASURE=VALUE"
    )
    options.add_argument(
        "--from-latest", action="store_true", help="skip the backlog on the first start"
    )
    options.add_argument(
        "--strict", action="store_true", help="stop at a refused message"
    )
    command(view, "topic", "warehouse", "home", repeats=True).add_argument(
        "name", choices=VIEWS
    )
    command(watch, "fact-logs", "home", repeats=True).add_argument(
        "name", choices=FACT_VIEWS
    )
    command(dashboard, "warehouse", "out", repeats=True).add_argument(
        "--mirror", metavar="WAREHOUSE"
    )
    command(panels, "database").add_argument(
        "--out", help="a new folder for the rows; default: show the first"
    )
    command(pipeline, "responses", "topic", "warehouse", "home")
    command(compact, "warehouse").add_argument(
        "--day", action="append", help="YYYY-MM-DD; default: all days"
    )
    command(merge_files, "table").add_argument(
        "--partition", action="append", help="such as a day; default: all"
    )
    options = command(replay, "warehouse")
    options.add_argument(
        "--register",
        action="store_true",
        help="first add unknown cities under the names they sent",
    )
    options.add_argument(
        "--limit", action="append", default=[], type=_limit, metavar="MEASURE=VALUE"
    )
    options = command(expire, "warehouse")
    options.add_argument("--keep-days", type=int, default=7)
    options.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(timezone.utc).date()
    )
    command(catch_up, "warehouse", "mirror")
    command(copy, "warehouse", "to")
    command(export, "warehouse", "out")
    command(folders, "table").add_argument("--unused", action="store_true")
    options = command(query, "data")
    options.add_argument("name", choices=discover_queries(), metavar="NAME")
    options.add_argument(
        "--out", help="a new folder for the result; default: show its first rows"
    )
    return parser


def _open_warehouse(spark: SparkSession, place: str) -> Warehouse:
    return (
        _open_jdbc_warehouse(spark, place)
        if place.startswith("jdbc:")
        else ParquetWarehouse(spark, place)
    )


def _open_jdbc_warehouse(spark: SparkSession, url: str) -> JdbcWarehouse:
    login = {
        key: os.environ.get(f"HAZELINE_DB_{key.upper()}")
        for key in ("user", "password")
    }
    return JdbcWarehouse(
        spark, url, {key: value for key, value in login.items() if value}
    )


def _open_topic(spark: SparkSession, args: Namespace) -> Topic:
    if not args.topic.startswith("kafka://"):
        return FolderTopic(spark, args.topic, args.batch_bytes)
    servers, _, name = args.topic.removeprefix("kafka://").partition("/")
    return KafkaTopic(spark, servers, name, batch_messages=args.batch_messages)


def _read_poll_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESPONSE_LOG_SCHEMA).parquet(path)


def _limit(text: str) -> tuple[str, float]:
    measure, _, value = text.partition("=")
    return measure, float(value)


def _trigger_interval(args: Namespace) -> str | None:
    return None if args.once else f"{args.every} seconds"
