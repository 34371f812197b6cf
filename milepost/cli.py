"""The command line: ``python -m milepost <command>``, or ``spark-submit milepost/__main__.py``."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import preparation
from milepost.plans import find_plans
from milepost.records import alerts
from milepost.records.master import synthesize_master
from milepost.records.readings import SPEED_LIMIT
from milepost.records.sightings import limit_lines_per_file
from milepost.schemas import ENVELOPE_SCHEMA, MASTER_CSV_SCHEMA
from milepost.scratch import keeping_outputs, materialize, get_checkpoint_dir
from milepost.session import build_session
from milepost.sources.csv_files import read_export, read_sighting_lines
from milepost.sources.streams import FILE_FORMATS, Channel
from milepost.sources.tables import read_registry
from milepost.sources.versions import get_current_paths
from milepost.sources.violation_table import ViolationTable
from milepost.streaming.alerting import SpeedingAlerts
from milepost.streaming.change_feed import Archiver
from milepost.streaming.job import BATCH_INTERVAL, StreamJob
from milepost.streaming.notifier import Notifier
from milepost.streaming.relay import Relay


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session if there is one."""
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        for name, plan in sorted(find_plans().items()):
            print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")
        return
    name = getattr(args, "name", f"milepost-{args.command}")
    args.run(SparkSession.getActiveSession() or build_session(name), args)


def _alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store every violation in a stream of device messages and alert its driver."""
    source = args.registry_options or {"path": args.registry}
    job = SpeedingAlerts(
        spark,
        f"{get_checkpoint_dir(spark)}/{args.name}",
        partial(read_registry, spark, args.registry_format, source),
        ViolationTable(spark, args.table),
        _build_channel(args, "alerts", Channel.to_topic).sink(
            spark, alerts.ALERT_MESSAGE_SCHEMA
        ),
        args.limit,
        args.preview,
    )
    stream = _build_channel(args, "stream").read(spark)
    if args.start == "latest":
        job.skip_backlog(stream)
    _run_streaming_job(job, stream, args)


def _notify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of alerts into text messages."""
    if args.envelopes:
        schema = ENVELOPE_SCHEMA
        decode = alerts.decode_envelopes
    else:
        schema = alerts.ALERT_MESSAGE_SCHEMA
        decode = alerts.decode_messages
    job = Notifier(spark, args.folder, args.sender, args.topic, decode, args.at_once)
    _run_streaming_job(job, _build_channel(args, "stream").read(spark, schema), args)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a folder of change envelopes to the JSON archive."""
    _run_streaming_job(
        Archiver(spark, args.folder),
        _build_channel(args, "stream").read(spark, ENVELOPE_SCHEMA),
        args,
    )


def _relay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry device messages, unchanged, from one stream to another."""
    job = Relay(
        spark,
        f"{get_checkpoint_dir(spark)}/{args.name}",
        _build_channel(args, "sink").sink(spark),
    )
    _run_streaming_job(job, _build_channel(args, "stream").read(spark), args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold a violation table's changes into a snapshot and list the folders no longer needed."""
    table = ViolationTable(spark, args.table)
    table.compact()
    for path in table.superseded():
        print(path)


def _synthesize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write an invented master table as CSV."""
    written = preparation.export_master(
        synthesize_master(spark, args.rows, args.seed), args.folder
    )
    print(*written.paths, sep="\n")


def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split an exported master table into a driver registry and sightings files."""
    master = read_export(spark, args.master, MASTER_CSV_SCHEMA)
    for written in preparation.split_master(master, args.folder):
        print(*written.paths, sep="\n")


def _locate(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that hold the current version of an output that reruns replace."""
    print(*get_current_paths(spark, args.folder), sep="\n")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the lines of devices' CSV files as messages."""
    lines = read_sighting_lines(spark, args.sightings)
    lines = materialize(
        limit_lines_per_file(lines, args.count) if args.count else lines
    )
    stream = _build_channel(args, "stream", Channel.to_topic).sink(spark)
    preparation.publish_sightings(lines, stream, args.quarantine)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a plan over a folder of tables."""
    with keeping_outputs(spark, args.keep) if args.keep else nullcontext():
        result = find_plans()[args.plan](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_channel(
    args: argparse.Namespace,
    name: str,
    topic: Callable[[str, str], Channel] = Channel.from_topic,
) -> Channel:
    """The stream that an argument names, with the format, options and columns given for it."""
    place, chosen, options, columns = (
        getattr(args, name + suffix)
        for suffix in ("", "_format", "_options", "_columns")
    )
    if chosen:
        path = {"path": place} if chosen in FILE_FORMATS else {}
        return Channel(chosen, path | options, columns)
    servers = getattr(args, "endpoint", None)
    usual = topic(servers, place) if servers else Channel.folder(place)
    return Channel(
        usual.format, {**usual.options, **options}, {**usual.columns, **columns}
    )


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, args: argparse.Namespace
) -> None:
    if args.once:
        job.catch_up(stream)
    else:
        job.start(stream, args.interval).awaitTermination()


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milepost", description="Vehicle speed telemetry."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the plans.")

    def command(
        run: Callable, *channels: str, streams: bool = False
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        added.set_defaults(run=run)
        if streams:
            added.add_argument(
                "--once", action="store_true", help="stop when caught up"
            )
            added.add_argument(
                "--interval", default=BATCH_INTERVAL, help="time between batches"
            )
        for name in channels:
            settings = partial(
                added.add_argument, type=_json_file, default={}, metavar="JSON_FILE"
            )
            added.add_argument(
                f"--{name}-format", help="any Spark data source, such as json"
            )
            settings(
                f"--{name}-options",
                help="its options; for a connector they name the stream",
            )
            settings(
                f"--{name}-columns",
                help="its own name for each column, where that differs",
            )
        return added

    add = command(_alerts, "stream", "alerts", streams=True).add_argument
    add(
        "name", help="application name; its position is kept under spark.checkpoint.dir"
    )
    add("stream", help="input folder, or topic")
    add("table", help="folder of the violation table")
    add("endpoint", nargs="?", help="Kafka servers; without them, streams are folders")
    add("--alerts", required=True, help="output folder, or topic")
    add(
        "--registry-format", default="parquet", help="a Spark data source, such as jdbc"
    )
    add(
        "--start",
        choices=["latest", "earliest"],
        default="latest",
        help="for a new application",
    )
    add("--limit", type=int, default=SPEED_LIMIT, help="the highest permitted speed")
    add("--preview", type=int, default=0, help="violations to show from each batch")
    add = (
        commands.choices["alerts"]
        .add_mutually_exclusive_group(required=True)
        .add_argument
    )
    add("--registry", help="path of the driver registry")
    add(
        "--registry-options",
        type=_json_file,
        help="JSON file with its connection settings",
    )

    add = command(_notify, "stream", streams=True).add_argument
    add("stream", help="the main job's alert folder")
    add(
        "folder",
        help="where to keep the outbox, subscriptions, quarantine and position",
    )
    add(
        "--envelopes",
        action="store_true",
        help="the input holds envelopes of alerts instead",
    )
    add("--sender", type=pkgutil.resolve_name, required=True, help="module:function")
    add("--topic", default=alerts.DEFAULT_TOPIC)
    add(
        "--at-once",
        type=int,
        default=alerts.MAX_CONCURRENT_SENDS,
        help="texts under way in each task",
    )

    add = command(_archive, "stream", streams=True).add_argument
    add("stream", help="folder of change envelopes")
    add("folder", help="where to keep the archive, quarantine and position")

    add = command(_relay, "stream", "sink", streams=True).add_argument
    add(
        "name", help="application name; its position is kept under spark.checkpoint.dir"
    )
    add("stream", help="input folder")
    add("sink", help="output folder")

    command(_compact).add_argument("table", help="folder of the violation table")
    command(_locate).add_argument("folder", help="folder of a job's output")

    add = command(_synthesize).add_argument
    add("rows", type=int)
    add("folder")
    add("--seed", type=int, default=0)

    add = command(_split).add_argument
    add("master", help="folder written by synthesize")
    add("folder", help="where to put registry and sightings")

    add = command(_publish, "stream").add_argument
    add("sightings", help="folder of CSV files")
    add("stream", help="output folder, or topic")
    add(
        "endpoint",
        nargs="?",
        help="Kafka servers; without them, the stream is a folder",
    )
    add("--quarantine", required=True, help="folder for lines that cannot be published")
    add(
        "--count", type=int, default=0, help="lines to take from each file; 0 takes all"
    )

    add = command(_run).add_argument
    add(
        "plan",
        choices=sorted(find_plans()),
        metavar="plan",
        help="see the list command",
    )
    add("tables", help="folder of input tables")
    add(
        "--output",
        help="a new folder for the result as Parquet; else its first rows are shown",
    )
    add(
        "--keep",
        help="a new folder for the tables, quarantines and summaries that it writes",
    )
    return parser
