"""Command-line interface with one subcommand per job, each operating on a warehouse directory."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from tunetrail.jobs import maintenance
from tunetrail.jobs.audit import audit_landing
from tunetrail.jobs.bootstrap import set_up
from tunetrail.jobs.dated_plays import update_dated_plays
from tunetrail.jobs.enrich import enrich
from tunetrail.jobs.export import DEFAULT_REPORTS, REPORT_NAMES, export
from tunetrail.jobs.ingest import ingest
from tunetrail.jobs.reach import update_daily_reach
from tunetrail.jobs.refresh import refresh
from tunetrail.jobs.sync import sync_database
from tunetrail.plans.estimates import estimate_trailing_reach
from tunetrail.plans.lookups import RETRY_STATUSES
from tunetrail.plans.reports import HOUR_OFFSET
from tunetrail.registry import get_all_queries, parse_parameters
from tunetrail.schemas import STORED_TABLES
from tunetrail.session import build_session
from tunetrail.sources import exports, landing
from tunetrail.sources.database import Database
from tunetrail.sources.warehouse import Warehouse
from tunetrail.streaming.enrichment import start_pairing
from tunetrail.streaming.feed import start_feed
from tunetrail.streaming.ingest import start_ingest
from tunetrail.streaming.scores import start_scores
from tunetrail.streaming.sessions import start_sessions
from tunetrail.streaming.trending import start_trends

STREAMS = {
    "ingest": start_ingest,
    "feed": start_feed,
    "sessions": start_sessions,
    "scores": start_scores,
    "trends": start_trends,
    "pairing": start_pairing,
}

# Jobs that take the landing zone and the warehouse and return a DataFrame to display or save.
LANDING_JOBS = {
    "audit": audit_landing,
    "refresh-songs": maintenance.refresh_songs,
    "restore-songs": maintenance.restore_songs,
    "apply-retries": maintenance.apply_retries,
    "recover-features": maintenance.recover_features,
    "merge-by-date": update_dated_plays,
}


def build_parser() -> argparse.ArgumentParser:
    warehouse_opts, landing_opts, run_at_opts, jdbc_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    landing_opts.add_argument("--landing", help="folder of the landed service answers")
    landing_opts.add_argument(
        "--landing-format", choices=landing.FORMATS, default="parquet"
    )
    landing_opts.add_argument(
        "--bare-pages", help="folder of polls saved as the service returned them"
    )
    run_at_opts.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        help="the run time, in UTC (default: now)",
    )
    jdbc_opts.add_argument("--database", help="a JDBC URL")
    jdbc_opts.add_argument(
        "--properties",
        type=Path,
        help="JSON file with JDBC properties such as user and password",
    )
    output_opts.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet (default: show its first rows)",
    )

    parser = argparse.ArgumentParser(
        prog="tunetrail", description="Load, enrich and analyse listening history."
    )
    parser.set_defaults(max_batch_bytes=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, description: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name,
            help=description,
            description=description,
            parents=[warehouse_opts, *parents],
        )

    setup_parser = add_command(
        "setup",
        "Create the absent tables, empty or from a folder or a database.",
        jdbc_opts,
    )
    setup_parser.add_argument(
        "--source", help="folder of <table>.parquet files to start from"
    )

    refresh_parser = add_command(
        "refresh",
        "Ingest, enrich, sync and export in one run.",
        landing_opts,
        run_at_opts,
        jdbc_opts,
    )
    refresh_parser.add_argument("--exports", help="folder for the reports")
    refresh_parser.add_argument(
        "--no-update", action="store_true", help="skip the ingest and the enrichment"
    )
    refresh_parser.add_argument(
        "--no-export", action="store_true", help="skip the reports"
    )

    ingest_parser = add_command("ingest", "Load the landed polls.", landing_opts)
    ingest_parser.add_argument(
        "--receipts",
        action="store_true",
        help="record what became of each poll's items",
    )
    enrich_parser = add_command(
        "enrich",
        "Add audio features from the landed lookups.",
        landing_opts,
        run_at_opts,
    )
    enrich_parser.add_argument(
        "--retry-statuses",
        type=int,
        nargs="+",
        default=RETRY_STATUSES,
        metavar="STATUS",
    )

    export_parser = add_command(
        "export", "Write reports to timestamped folders.", run_at_opts
    )
    export_parser.add_argument(
        "--exports", required=True, help="folder for the reports"
    )
    export_parser.add_argument(
        "--reports", nargs="+", choices=REPORT_NAMES, default=DEFAULT_REPORTS
    )
    export_parser.add_argument("--format", choices=exports.FORMATS, default="csv")
    export_parser.add_argument("--hour-offset", type=int, default=HOUR_OFFSET)

    stream_parser = add_command(
        "stream", "Run a stream over the landing folder.", landing_opts
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "5 minutes"',
    )
    stream_parser.add_argument(
        "--max-batch-bytes", type=int, help="the most input to take in one micro-batch"
    )

    for name, job in LANDING_JOBS.items():
        add_command(name, job.__doc__.splitlines()[0], landing_opts, output_opts)
    add_command(
        "reconcile-genres",
        "Merge the artists' genre texts and genre rows into each other.",
        output_opts,
    )
    add_command(
        "update-reach", "Bring the daily audience summaries up to date.", output_opts
    )
    add_command("compact", "Rewrite each stored table as a single load.")
    add_command(
        "superseded", "List the folders of table versions that new reads no longer use."
    )
    add_command(
        "correct",
        "Run all song, genre and ledger corrections, and update a database.",
        landing_opts,
        jdbc_opts,
        output_opts,
    )
    add_command(
        "sync", "Bring a relational database in step with the warehouse.", jdbc_opts
    )
    query_parser = add_command(
        "query", "Run a query; the warehouse is not changed.", output_opts
    )
    query_parser.add_argument("name", choices=get_all_queries())
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    add_command(
        "sql", "Run Spark SQL over the stored tables.", output_opts
    ).add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if "landing" in args and not args.landing and not getattr(args, "no_update", False):
        parser.error(f"{args.command} needs --landing")
    if args.command == "sync" and not args.database:
        parser.error("sync needs --database")
    if args.command == "query":
        try:
            args.parameters = parse_parameters(get_all_queries()[args.name], args.set)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tunetrail").setLevel(logging.INFO)
    result_df = run_command(Warehouse(build_session(), args.warehouse), args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(truncate=40)


def run_command(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame | None:
    """Run the parsed subcommand and return its result DataFrame, if any."""
    landing_zone = database = None
    if getattr(args, "landing", None):
        landing_args = args.landing_format, args.max_batch_bytes, args.bare_pages
        landing_zone = landing.LandingZone(warehouse.spark, args.landing, *landing_args)
    if getattr(args, "database", None):
        properties = json.loads(args.properties.read_text()) if args.properties else {}
        database = Database(warehouse.spark, args.database, properties)

    match args.command:
        case "setup":
            set_up(
                warehouse,
                Warehouse(warehouse.spark, args.source) if args.source else database,
            )
        case "refresh":
            flags = {
                "with_update": not args.no_update,
                "with_export": not args.no_export,
            }
            refresh(
                warehouse,
                landing_zone,
                args.exports,
                run_at=args.run_at,
                database=database,
                **flags,
            )
        case "ingest":
            ingest(landing_zone, warehouse, with_receipts=args.receipts)
        case "enrich":
            enrich(landing_zone, warehouse, args.run_at, args.retry_statuses)
        case "export":
            export(
                warehouse,
                args.exports,
                args.run_at,
                args.reports,
                args.format,
                args.hour_offset,
            )
        case "stream":
            STREAMS[args.name](
                landing_zone, warehouse, args.interval
            ).awaitTermination()
        case "reconcile-genres":
            return maintenance.reconcile_genres(warehouse)
        case "update-reach":
            return estimate_trailing_reach(update_daily_reach(warehouse))
        case "compact":
            for spec in STORED_TABLES:
                warehouse.table(spec).compact()
        case "superseded":
            for version_dir in warehouse.superseded_versions():
                print(version_dir)
        case "correct":
            return maintenance.correct_all(landing_zone, warehouse, database)
        case "sync":
            sync_database(warehouse, database)
        case "query":
            return get_all_queries()[args.name](
                warehouse.spark, warehouse.root, **args.parameters
            )
        case "sql":
            return warehouse.sql(args.statement)
        case name:
            return LANDING_JOBS[name](landing_zone, warehouse)
    return None
