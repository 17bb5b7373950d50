"""The command line. Every command exits with status 1 if its job or check fails."""

from __future__ import annotations

import argparse
import logging
import signal
import sys
from argparse import Namespace
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from matchlake.bronze.adoption import import_tables
from matchlake.bronze.json_files import DEFAULT_REGION, land_json_files
from matchlake.bronze.tables import (
    LEAGUE_ENTRIES_RAW,
    MATCH_DETAILS_RAW,
    MATCH_TIMELINES_RAW,
)
from matchlake.errors import CheckFailed, JobFailed
from matchlake.gold.tables import GOLD_TABLES
from matchlake.monitoring.run_logs import reconstruct_run_status
from matchlake.plans.build import TABLE_NAMES, build_lake, refresh_lake, run_smoke_test
from matchlake.plans.catalog import LIVE_VIEWS, register_views, list_stored_tables
from matchlake.plans.control import Outcome, StopSignal
from matchlake.plans.extraction import Landing, run_extraction
from matchlake.plans.replay import TEAM_FEATS, backfill_fields
from matchlake.plans.silver_load import CHUNK_ROWS
from matchlake.quality.drift import require_no_type_changes, schema_drift_report
from matchlake.quality.keys import key_violations
from matchlake.quality.required_fields import check_required_fields
from matchlake.quality.validation import validate_lake
from matchlake.reports import REPORTS
from matchlake.serving.csv_export import export_csv
from matchlake.serving.database import export_database
from matchlake.session import build_session
from matchlake.silver.current_ladder import upsert_ladder
from matchlake.silver.matches import TEAMS
from matchlake.silver.readers import SilverFolder
from matchlake.sources.feeds import API_CALLS, API_RESPONSES, RUN_LOG_LINES
from matchlake.sources.jdbc import Database
from matchlake.sources.lake import Declared, Lake, Layer
from matchlake.sources.location import Location
from matchlake.sources.table import Table
from matchlake.streaming.inbox import Inbox, run_available_now
from matchlake.streaming.matches import readiness_writer, silver_writer, totals_writer
from matchlake.streaming.monitors import incident_writer, rate_writer
from matchlake.streaming.responses import landing_writer

# Each stream's inputs, and what builds its writer from them and the lake.
_STREAMS: dict[str, tuple[Sequence[Declared], Callable[..., DataStreamWriter]]] = {
    "landing": ([API_RESPONSES], landing_writer),
    "silver": ([MATCH_DETAILS_RAW], silver_writer),
    "totals": ([MATCH_DETAILS_RAW], totals_writer),
    "readiness": ([MATCH_DETAILS_RAW, MATCH_TIMELINES_RAW], readiness_writer),
    "rates": ([API_CALLS], rate_writer),
    "incidents": ([RUN_LOG_LINES], incident_writer),
}
_WINDOWED_STREAMS = ("rates", "incidents")


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("matchlake").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        args.run(build_session(args.master), args)
    except JobFailed as failure:
        print(f"failed: {failure}", file=sys.stderr)
        return 1
    return 0


def land(spark: SparkSession, args: Namespace) -> None:
    """Land waiting API responses in the six bronze tables."""
    lake = _open_lake(spark, args)
    responses = _read_responses(spark, args)
    with _stop_on_signal() as stop:
        _print_counts(run_extraction(lake, responses, _landing_config(args), stop))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Land waiting API responses, add the new rows to silver and rebuild gold."""
    lake = _open_lake(spark, args)
    responses = _read_responses(spark, args)
    with _stop_on_signal() as stop:
        _print_outcomes(refresh_lake(lake, responses, _landing_config(args), stop))


def load_files(spark: SparkSession, args: Namespace) -> None:
    """Land JSON-array files, named <bronze table>.json, in bronze."""
    lake = _open_lake(spark, args)
    files = Layer.open(spark, args.folder).location
    _print_counts(land_json_files(lake.bronze, files, lake.new_run(), args.region))


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Copy raw tables that were collected with other tools into a new lake's bronze layer."""
    source = Layer.open(spark, args.folder).location
    _print_counts(import_tables(_open_lake(spark, args).bronze, source, args.format))


def build(spark: SparkSession, args: Namespace) -> None:
    """Load silver from bronze and rebuild gold."""
    with _stop_on_signal() as stop:
        outcomes = build_lake(
            _open_lake(spark, args),
            args.tables,
            chunk_rows=args.chunk_rows,
            strict=args.strict,
            min_sample_size=args.min_sample_size,
            stop=stop,
        )
    _print_outcomes(outcomes)


def status(spark: SparkSession, args: Namespace) -> None:
    """Tell from a run's log folder which tables it finished, even if it was killed."""
    tables = reconstruct_run_status(spark, args.folder, TABLE_NAMES).collect()
    _print_counts({table.table_name: table.status for table in sorted(tables)})


def smoke(spark: SparkSession, args: Namespace) -> None:
    """Build an empty lake from JSON-array files; fail if any table stays empty."""
    tables = run_smoke_test(
        _open_lake(spark, args), Layer.open(spark, args.folder).location
    ).collect()
    _print_counts({table.table_name: table.row_count for table in tables})
    if empty := [table.table_name for table in tables if not table.passed]:
        raise CheckFailed(f"no rows in {', '.join(empty)}")


def update_ladder(spark: SparkSession, args: Namespace) -> None:
    """Upsert the raw ladder rows into the table of each player's newest sighting."""
    lake = _open_lake(spark, args)
    print(f"{upsert_ladder(lake, lake.bronze.read(LEAGUE_ENTRIES_RAW))} players")


def replay_feats(spark: SparkSession, args: Namespace) -> None:
    """Add the team feats to the stored teams table from the raw history."""
    print(f"{backfill_fields(_open_lake(spark, args), TEAMS, TEAM_FEATS)} teams")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite each table of several loads as one, and list the folders no longer in use."""
    lake = _open_lake(spark, args)
    jobs = [(table, table.compact) for table in list_stored_tables(lake).values()]
    jobs += [(view.changes(lake), partial(view.compact, lake)) for view in LIVE_VIEWS]
    for table, rewrite in jobs:
        if len(table.manifest().loads) > 1:
            rewrite()
        for folder in table.unused_folders():
            print(folder)


def check_gold(spark: SparkSession, args: Namespace) -> None:
    """Compare every group of the stored aggregates with stored silver."""
    print(f"{validate_lake(_open_lake(spark, args))} groups agree")


def check_keys(spark: SparkSession, args: Namespace) -> None:
    """Check gold against the NOT NULL and primary key rules of the serving database."""
    gold = _open_lake(spark, args).gold
    gold.require(GOLD_TABLES)
    broken = key_violations(gold).filter("bad_rows > 0").collect()
    if broken:
        raise CheckFailed(
            ", ".join(f"{r.table_name} {r.rule}: {r.bad_rows} rows" for r in broken)
        )


def check_drift(spark: SparkSession, args: Namespace) -> None:
    """Show drifting participant fields; fail if one has changed its type."""
    report = schema_drift_report(spark, _open_lake(spark, args).bronze.location.uri)
    findings = report.filter("action <> 'keep'").orderBy("patch", "field").collect()
    _print_counts({f"{row.patch} {row.field}": row.action for row in findings})
    require_no_type_changes(findings)


def check_fields(spark: SparkSession, args: Namespace) -> None:
    """Put match documents that lack a required field in quarantine; fail if there are any."""
    lake = _open_lake(spark, args)
    lake.bronze.require([MATCH_DETAILS_RAW])
    check_required_fields(lake.bronze, Table(lake.root / "quarantine"), fail=True)


def export_files(spark: SparkSession, args: Namespace) -> None:
    """Export the gold tables as CSV for a bulk load."""
    export = export_csv(_open_lake(spark, args).gold, Location(spark, args.folder))
    _print_counts(
        {f"{export.location / name}": t["rows"] for name, t in export.tables.items()}
    )


def export_jdbc(spark: SparkSession, args: Namespace) -> None:
    """Replace the gold tables of a database in one transaction."""
    lake = _open_lake(spark, args)
    rejects = lake.root / "rejects" if args.set_aside else None
    _print_counts(export_database(lake.gold, Database(spark, args.url), rejects))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a stream over the Parquet files that arrive in <folder>/<input table>."""
    inputs, make_writer = _STREAMS[args.name]
    if args.name in _WINDOWED_STREAMS:
        make_writer = partial(make_writer, max_delay=args.max_delay)
    inboxes = (
        Inbox(Location(spark, args.folder) / t.name, t, args.max_bytes) for t in inputs
    )
    writer = make_writer(
        *(inbox.stream() for inbox in inboxes), _open_lake(spark, args)
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the lake's tables."""
    register_views(_open_lake(spark, args))
    _write_or_show(spark.sql(args.statement), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on a folder of tables."""
    folder = SilverFolder(args.folder) if args.from_silver else args.folder
    _write_or_show(REPORTS[args.name](spark, folder), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default left to spark-submit"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="print the whole run log"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, on_lake: bool = True) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        if on_lake:
            command.add_argument(
                "--lake", required=True, help="root folder of the lake"
            )
            for layer in ("bronze", "silver", "gold"):
                command.add_argument(f"--{layer}", help=f"instead of <lake>/{layer}")
        return command

    for command in (add(land), add(refresh)):
        command.add_argument("folder", help="holds api_responses.parquet")
        command.add_argument("--queue", help="land only this queue's ladder pages")
        command.add_argument(
            "--tiers", nargs="+", help="land only these tiers' ladder pages"
        )
        command.add_argument(
            "--batch-size",
            type=int,
            default=Landing().batch_size,
            help="0 for a batch per table",
        )

    add(status, on_lake=False).add_argument("folder", help="<lake>/_logs/<run id>")

    command = add(load_files)
    command.add_argument("folder")
    command.add_argument("--region", default=DEFAULT_REGION)

    command = add(adopt)
    command.add_argument("folder")
    command.add_argument("--format", default="parquet")

    command = add(build)
    command.add_argument(
        "--tables", nargs="+", choices=TABLE_NAMES, default=TABLE_NAMES
    )
    command.add_argument(
        "--chunk-rows", type=int, default=CHUNK_ROWS, help="bronze rows per step"
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on an unreadable number"
    )
    command.add_argument("--min-sample-size", type=int, default=1)

    add(smoke).add_argument("folder")
    for run in (update_ladder, replay_feats, compact):
        add(run)
    for run in (check_gold, check_keys, check_drift, check_fields):
        add(run)
    add(export_files).add_argument("folder")

    command = add(export_jdbc)
    command.add_argument("url", help="JDBC URL")
    command.add_argument(
        "--set-aside", action="store_true", help="leave out rows that break a key"
    )

    command = add(stream)
    command.add_argument("name", choices=_STREAMS)
    command.add_argument("folder")
    command.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    command.add_argument("--max-bytes", type=int, help="input size of a micro-batch")
    command.add_argument(
        "--max-delay", help="when rates and incidents close a window: '7 days'"
    )

    query = add(sql)
    named = add(report, on_lake=False)
    query.add_argument("statement")
    named.add_argument("name", choices=REPORTS, metavar="name", help=", ".join(REPORTS))
    named.add_argument("folder", help="holds bronze tables and feeds")
    named.add_argument(
        "--from-silver", action="store_true", help="the folder is a silver layer"
    )
    for command in (query, named):
        command.add_argument(
            "--output", help="write all rows as Parquet to this new folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake.at(spark, args.lake, args.bronze, args.silver, args.gold)


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    folder = Layer.open(spark, args.folder)
    folder.require([API_RESPONSES])
    return folder.read(API_RESPONSES)


def _landing_config(args: Namespace) -> Landing:
    return Landing(args.queue, args.tiers, args.batch_size or None)


@contextmanager
def _stop_on_signal() -> Iterator[StopSignal]:
    """Turn the first SIGINT or SIGTERM into a stop after the running step; a second one aborts."""
    stop = StopSignal()

    def restore() -> None:
        for number, handler in previous.items():
            signal.signal(number, handler)

    def request_stop(*_: object) -> None:
        stop.request()
        restore()

    previous = {
        n: signal.signal(n, request_stop) for n in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop
    finally:
        restore()


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=False)


def _print_outcomes(outcomes: Mapping[str, Outcome]) -> None:
    _print_counts(
        {name: "skipped" if o.skipped else o.rows for name, o in outcomes.items()}
    )


def _print_counts(counts: Mapping[str, object]) -> None:
    for name, count in counts.items():
        print(f"{name}: {count}")
