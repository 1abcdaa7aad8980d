"""Turn transit vehicle position reports into trips, maps and service reports."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vehiclepaths.defaults import (
    FILES_PER_BATCH,
    LATENESS_S,
    LOCAL_ZONE,
    PATH_TIMEOUT_S,
)
from vehiclepaths.jobs import (
    chains,
    history,
    ingest,
    maintenance,
    maps,
    routes,
    tracking,
    viewports,
)
from vehiclepaths.plans import named_queries
from vehiclepaths.session import get_session, create_stream_session
from vehiclepaths.sources.landing import ORIGIN, LandingArea
from vehiclepaths.sources.messages import read_messages, stream_messages
from vehiclepaths.sources.path_store import PathStore, read_paths
from vehiclepaths.sources.quarantine import Quarantine
from vehiclepaths.sources.tables import read_input_table, stream_input_table
from vehiclepaths.streaming import alerts, boards, paths, standing_jobs, tracker
from vehiclepaths.streaming import ingest as intake
from vehiclepaths.streaming.replay import run_available_now

Option = tuple[str, dict]
Arguments = argparse.Namespace

_COMMANDS: dict[Callable, Sequence[Option]] = {}


def _command(*options: Option) -> Callable:
    """Register a function as a subcommand. Its name and docstring become the command's name and help."""

    def register(handler: Callable) -> Callable:
        _COMMANDS[handler] = options
        return handler

    return register


def _required(flag: str, help_text: str, **kwargs) -> Option:
    return flag, {"required": True, "help": help_text, **kwargs}


def _optional(flag: str, help_text: str, **kwargs) -> Option:
    return flag, {
        "help": (
            f"{help_text} (default %(default)s)" if "default" in kwargs else help_text
        ),
        **kwargs,
    }


def _files_per_batch(default: int = FILES_PER_BATCH) -> Option:
    return _optional(
        "--files-per-batch",
        "input files per micro-batch, 0 for all",
        type=int,
        default=default,
    )


RESPONSES_INPUT = _required("--input", "Parquet table of raw feed responses")
PINGS_INPUT = _required("--input", "Parquet table of pings")
LANDING_INPUT = _required("--input", "folder of landed JSON lines")
MESSAGES_INPUT = _required("--input", "Parquet table of queue messages")
PATHS_INPUT = _required("--input", "paths in folders by agency and date")
OUTPUT = _required("--output", "folder to write to")
STORE = _required(
    "--store", "folder with the archive, the open paths and the route catalog"
)
ALLOWLIST_OPTIONS = (
    _optional("--agencies", "Parquet table of admitted agencies"),
    _optional(
        "--admit", "admitted agency ids, instead of or besides the table", nargs="+"
    ),
)
STRICT = _optional(
    "--strict", "fail on bad input instead of quarantining it", action="store_true"
)
AGENCY_FILTER = _optional("--agency", "work on this agency only")
AGENCY = _required("--agency", "agency id")
ROUTE = _optional("--route", "route id")
FORMAT = _optional(
    "--format",
    "file format of the paths",
    choices=("parquet", "json"),
    default="parquet",
)
TIMEOUT = _optional(
    "--timeout", "seconds of silence that end a path", type=int, default=PATH_TIMEOUT_S
)
LATENESS = _optional(
    "--lateness",
    "seconds by which a ping may trail a newer one",
    type=int,
    default=LATENESS_S,
)
DEDUP = _optional(
    "--dedup",
    "apply only the first message of each deduplication id",
    action="store_true",
)
ZONE = _optional("--zone", "time zone of local dates", default=LOCAL_ZONE)
LOAD = _required(
    "--load", "number of this load, higher than that of earlier ones", type=int
)
CHECKPOINT = _required(
    "--checkpoint", "folder in which the stream keeps its progress and state"
)
ONCE = _optional(
    "--once", "stop when the input that has arrived is done", action="store_true"
)
STREAM_OPTIONS = (OUTPUT, CHECKPOINT, ONCE, _files_per_batch())


def _read_allowed_agencies(spark: SparkSession, args: Arguments) -> DataFrame:
    if not args.agencies and not args.admit:
        raise SystemExit("Name the admitted agencies with --agencies or --admit")
    cli_agencies = spark.range(1).select(
        F.explode(F.lit(args.admit or []).cast("array<string>")).alias("agency_id")
    )
    return (
        cli_agencies.union(read_input_table(spark, args.agencies, "agencies"))
        if args.agencies
        else cli_agencies
    )


def _read_feed(spark: SparkSession, args: Arguments) -> tuple[DataFrame, DataFrame]:
    return read_input_table(
        spark, args.input, "vehicle_snapshots"
    ), _read_allowed_agencies(spark, args)


def _read_input_stream(
    spark: SparkSession, args: Arguments, table: str = "pings"
) -> DataFrame:
    return stream_input_table(spark, args.input, table, args.files_per_batch)


def _read_message_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return stream_messages(spark, args.input, args.files_per_batch)


def _report_quarantine(spark: SparkSession, base_dir: str) -> None:
    print(f"In {base_dir}/quarantine:")
    Quarantine(spark, f"{base_dir}/quarantine").read().groupBy(
        "source", "problem"
    ).count().show(truncate=False)


@_command(RESPONSES_INPUT, OUTPUT, *ALLOWLIST_OPTIONS, STRICT)
def land(spark: SparkSession, args: Arguments) -> None:
    """Land vehicle feed items as JSON lines, partitioned by agency and date."""
    ingest.land_feed(*_read_feed(spark, args), args.output, strict=args.strict)
    _report_quarantine(spark, args.output)


@_command(RESPONSES_INPUT, OUTPUT, *ALLOWLIST_OPTIONS, AGENCY_FILTER, ZONE, STRICT)
def enqueue(spark: SparkSession, args: Arguments) -> None:
    """Append vehicle feed items to a message table."""
    ingest.enqueue_feed(
        *_read_feed(spark, args), args.output, args.agency, args.zone, args.strict
    )
    _report_quarantine(spark, args.output)


@_command(
    STORE,
    _optional("--open-paths", "Parquet table of open paths"),
    _optional("--archived-paths", "Parquet table of finished paths"),
    _optional("--routes", "Parquet table of routes"),
)
def init_store(spark: SparkSession, args: Arguments) -> None:
    """Initialize a store from existing tables."""
    store = PathStore(spark, args.store)
    if args.open_paths:
        store.open_paths.initialize(
            read_input_table(spark, args.open_paths, "open_paths")
        )
    if args.archived_paths:
        store.add_to_archive(
            read_input_table(spark, args.archived_paths, "archived_paths")
        )
    if args.routes:
        routes.import_catalog(
            read_input_table(spark, args.routes, "routes"), args.store
        )


@_command(
    MESSAGES_INPUT,
    STORE,
    TIMEOUT,
    DEDUP,
    _optional("--since", "first UTC day of messages to read", type=date.fromisoformat),
    _optional("--one-tick", "apply all messages as one tick", action="store_true"),
)
def track(spark: SparkSession, args: Arguments) -> None:
    """Process queued messages: extend open paths and archive finished ones."""
    track_fn = tracking.tick if args.one_tick else tracking.track
    track_fn(
        read_messages(spark, args.input, args.since),
        PathStore(spark, args.store),
        args.timeout,
        args.dedup,
    )
    _report_quarantine(spark, args.store)


@_command(STORE, TIMEOUT)
def flush(spark: SparkSession, args: Arguments) -> None:
    """Apply the last minute of messages still buffered by a stopped queue stream."""
    tracking.flush(PathStore(spark, args.store), args.timeout)


@_command(RESPONSES_INPUT, STORE, AGENCY_FILTER)
def refresh_routes(spark: SparkSession, args: Arguments) -> None:
    """Replace route catalogs with those from the latest parseable responses."""
    routes.refresh_catalog(
        read_input_table(spark, args.input, "route_snapshots"), args.store, args.agency
    )
    _report_quarantine(spark, args.store)


@_command(
    STORE,
    OUTPUT,
    AGENCY,
    _optional("--date", "day, or none for the open paths", type=date.fromisoformat),
    ROUTE,
)
def draw_map(spark: SparkSession, args: Arguments) -> None:
    """Write an agency's open paths, or one day's paths for one or all routes, as cleaned GeoJSON."""
    print(
        maps.write_map(
            spark, args.store, args.output, args.agency, args.date, args.route
        )
    )


@_command(STORE)
def list_obsolete(spark: SparkSession, args: Arguments) -> None:
    """List the version folders that a store no longer needs, for a retention policy to expire."""
    store = PathStore(spark, args.store)
    for table in (
        store.archive,
        store.open_paths,
        routes.stored_catalog(spark, args.store),
    ):
        for folder in table.obsolete_folders():
            print(folder)


@_command(LANDING_INPUT, OUTPUT, TIMEOUT)
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the path history from all landed pings."""
    history.backfill(
        LandingArea(spark, args.input).pings(),
        args.output,
        args.timeout,
        arrival=[ORIGIN],
    )


@_command(PINGS_INPUT, STORE, LOAD, TIMEOUT)
def add_load(spark: SparkSession, args: Arguments) -> None:
    """Apply an incremental load of pings to a store's open paths."""
    history.add_load(
        read_input_table(spark, args.input, "pings"),
        PathStore(spark, args.store),
        args.load,
        args.timeout,
    )


@_command(PINGS_INPUT, STORE, LOAD, TIMEOUT)
def insert_late(spark: SparkSession, args: Arguments) -> None:
    """Merge late pings into their matching open paths in event-time order."""
    store = PathStore(spark, args.store)
    history.insert_late_pings(
        read_input_table(spark, args.input, "pings"), store, args.load, args.timeout
    )


@_command(
    PATHS_INPUT,
    FORMAT,
    OUTPUT,
    AGENCY,
    _required("--date", "day", type=date.fromisoformat),
    _optional("--vehicle", "vehicle id"),
    ROUTE,
)
def export(spark: SparkSession, args: Arguments) -> None:
    """Export the stored paths for an agency and day to a GeoJSON file, without cleaning them."""
    stored_paths = read_paths(spark, args.input, args.format, [args.date])
    manifest = maps.export_selection(
        stored_paths, args.output, args.agency, str(args.date), args.vehicle, args.route
    )
    manifest.select("disk_name", "feature_count", "point_count").show(truncate=False)


@_command(
    _required("--input", "folder of GeoJSON files"),
    _required(
        "--archive",
        "Parquet paths in folders by agency and date, such as a store's archive",
    ),
    _optional(
        "--skip-foreign",
        "pass over Features that are no paths, instead of failing",
        action="store_true",
    ),
)
def import_maps(spark: SparkSession, args: Arguments) -> None:
    """Import paths from GeoJSON files into an archive, skipping those already present."""
    maintenance.import_geojson(spark, args.input, args.archive, args.skip_foreign)


@_command(PATHS_INPUT, FORMAT, OUTPUT)
def index_views(spark: SparkSession, args: Arguments) -> None:
    """Index an archive by map tile and hour, for find-in-view."""
    viewports.ViewportIndex(spark, args.output).build(
        read_paths(spark, args.input, args.format)
    )


@_command(
    _required("--index", "folder written by index-views"),
    AGENCY,
    _required("--box", "west, south, east and north, in degrees", type=float, nargs=4),
    _required(
        "--during",
        "start and end, as ISO times with an offset",
        type=datetime.fromisoformat,
        nargs=2,
    ),
    _required("--output", "new folder for the trips as Parquet"),
)
def find_in_view(spark: SparkSession, args: Arguments) -> None:
    """List the trips that were inside a bounding box during a time range."""
    viewports.ViewportIndex(spark, args.index).view(
        args.agency, args.box, *args.during
    ).write.parquet(args.output)


@_command(PATHS_INPUT, FORMAT, OUTPUT)
def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite an archive without duplicates or invalid points. A Parquet archive can be compacted in place."""
    maintenance.compact_archive(read_paths(spark, args.input, args.format), args.output)


@_command(RESPONSES_INPUT, OUTPUT, *ALLOWLIST_OPTIONS, TIMEOUT)
def day_maps(spark: SparkSession, args: Arguments) -> None:
    """Run all stages from raw responses to a map file per agency and day."""
    chains.feed_to_day_maps(*_read_feed(spark, args), args.output, args.timeout)
    _report_quarantine(spark, args.output)


@_command(RESPONSES_INPUT, OUTPUT, *ALLOWLIST_OPTIONS, TIMEOUT)
def live_maps(spark: SparkSession, args: Arguments) -> None:
    """Run all stages from raw responses to a live map per agency."""
    chains.feed_to_live_maps(*_read_feed(spark, args), args.output, args.timeout)
    _report_quarantine(spark, args.output)


@_command(RESPONSES_INPUT, *STREAM_OPTIONS, *ALLOWLIST_OPTIONS)
def stream_land(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously land vehicle feed items."""
    snapshots = _read_input_stream(spark, args, "vehicle_snapshots")
    return standing_jobs.land_responses(
        snapshots, _read_allowed_agencies(spark, args), args.output, args.checkpoint
    )


@_command(RESPONSES_INPUT, *STREAM_OPTIONS, *ALLOWLIST_OPTIONS)
def stream_enqueue(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously append vehicle feed items to a message table."""
    snapshots = _read_input_stream(spark, args, "vehicle_snapshots")
    return standing_jobs.enqueue_responses(
        snapshots, _read_allowed_agencies(spark, args), args.output, args.checkpoint
    )


@_command(
    RESPONSES_INPUT,
    STORE,
    CHECKPOINT,
    ONCE,
    _files_per_batch(),
    *ALLOWLIST_OPTIONS,
    TIMEOUT,
    DEDUP,
)
def stream_to_store(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously enqueue vehicle feed items and apply them to a store."""
    feed = _read_input_stream(spark, args, "vehicle_snapshots"), _read_allowed_agencies(
        spark, args
    )
    return standing_jobs.enqueue_and_track(
        *feed, args.store, args.checkpoint, args.timeout, args.dedup
    )


@_command(MESSAGES_INPUT, STORE, CHECKPOINT, ONCE, _files_per_batch(0), TIMEOUT, DEDUP)
def stream_queue(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously apply queued messages to a store."""
    messages = _read_message_stream(spark, args)
    return standing_jobs.track_messages(
        messages, args.store, args.checkpoint, args.timeout, args.dedup
    )


@_command(RESPONSES_INPUT, STORE, CHECKPOINT, ONCE, _files_per_batch())
def stream_routes(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously refresh a store's route catalogs."""
    return standing_jobs.refresh_catalogs(
        _read_input_stream(spark, args, "route_snapshots"), args.store, args.checkpoint
    )


@_command(LANDING_INPUT, *STREAM_OPTIONS, LATENESS, TIMEOUT)
def stream_paths(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously sessionize landed pings into finished paths."""
    folders = args.input, args.output, args.checkpoint
    return paths.build_paths(
        spark, *folders, args.files_per_batch, args.lateness, args.timeout
    )


@_command(CHECKPOINT, OUTPUT)
def draw_open_paths(spark: SparkSession, args: Arguments) -> None:
    """Write a live map per agency from the open paths in the stream-paths checkpoint."""
    open_paths = paths.read_open_paths(spark, args.checkpoint)
    maps.write_live_maps(
        open_paths.select("agency_id").distinct(), open_paths, args.output
    )


@_command(PINGS_INPUT, *STREAM_OPTIONS, TIMEOUT)
def stream_idle_paths(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously emit paths once their vehicle reaches the inactivity timeout."""
    return paths.flush_idle_paths(
        _read_input_stream(spark, args), args.output, args.checkpoint, args.timeout
    )


@_command(PINGS_INPUT, *STREAM_OPTIONS, LATENESS, TIMEOUT)
def stream_tracker(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously track one open path per vehicle."""
    return tracker.track_vehicles(
        _read_input_stream(spark, args),
        args.output,
        args.checkpoint,
        args.lateness,
        args.timeout,
    )


@_command(RESPONSES_INPUT, *STREAM_OPTIONS, *ALLOWLIST_OPTIONS, ZONE)
def stream_feed(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously parse raw responses into typed pings."""
    snapshots = _read_input_stream(spark, args, "vehicle_snapshots")
    return intake.parse_feed(
        snapshots,
        _read_allowed_agencies(spark, args),
        args.output,
        args.checkpoint,
        args.zone,
    )


@_command(LANDING_INPUT, *STREAM_OPTIONS)
def stream_to_parquet(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously copy landed pings to Parquet."""
    return intake.convert_landed_pings(
        spark, args.input, args.output, args.checkpoint, args.files_per_batch
    )


@_command(PINGS_INPUT, *STREAM_OPTIONS, LATENESS)
def stream_timely_pings(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously drop late pings."""
    return intake.drop_late_pings(
        _read_input_stream(spark, args), args.output, args.checkpoint, args.lateness
    )


@_command(
    PINGS_INPUT,
    *STREAM_OPTIONS,
    _required(
        "--lateness", "seconds to remember a report; later ones are dropped", type=int
    ),
)
def stream_ping_dedup(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously deduplicate pings."""
    return intake.drop_repeated_pings(
        _read_input_stream(spark, args), args.output, args.checkpoint, args.lateness
    )


@_command(
    MESSAGES_INPUT,
    *STREAM_OPTIONS,
    _optional("--memory-days", "look ids up only so many days back", type=int),
)
def stream_message_dedup(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously emit one message per deduplication id."""
    messages = _read_message_stream(spark, args)
    return intake.drop_repeated_messages(
        messages, args.output, args.checkpoint, args.memory_days
    )


@_command(
    PINGS_INPUT, *STREAM_OPTIONS, _required("--routes", "Parquet table of routes")
)
def stream_positions(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously update every vehicle's last known position."""
    route_names = read_input_table(spark, args.routes, "routes")
    return boards.keep_latest_positions(
        _read_input_stream(spark, args), route_names, args.output, args.checkpoint
    )


@_command(PINGS_INPUT, *STREAM_OPTIONS)
def stream_activity(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously count each route's vehicles over a sliding window."""
    return boards.count_route_activity(
        _read_input_stream(spark, args), args.output, args.checkpoint
    )


@_command(PINGS_INPUT, *STREAM_OPTIONS, LATENESS, TIMEOUT)
def stream_alerts(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    """Continuously raise and close alerts for vehicles that are missing from their feed."""
    return alerts.watch_for_silence(
        _read_input_stream(spark, args),
        args.output,
        args.checkpoint,
        args.lateness,
        args.timeout,
    )


@_command(
    (
        "name",
        {"choices": named_queries(), "metavar": "NAME", "help": "see list-queries"},
    ),
    _required("--data-dir", "folder of the input tables"),
    _optional(
        "--output",
        "new folder for the result as Parquet; without it, the first rows are shown",
    ),
)
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query."""
    result = named_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vehiclepaths", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    subparsers.add_parser("list-queries", help="List the named queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in named_queries().items():
            print(f"{name:26}{inspect.getdoc(query_fn)}")
        return
    spark = SparkSession.getActiveSession() or get_session()
    is_stream = "once" in args
    writer = args.run(create_stream_session(spark) if is_stream else spark, args)
    if writer is not None and args.once:
        run_available_now(writer)
    elif writer is not None:
        writer.start().awaitTermination()
