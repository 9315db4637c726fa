"""Command-line interface. Each command is a thin wrapper around the library."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from forecourt import catalog, rules
from forecourt.identity.clusters import identity_clusters
from forecourt.models.churn import deduplicate_features, score_churn
from forecourt.plans.arrivals import DayRange
from forecourt.plans.audit import failed_checks, run_audit, trace_revenue_gap
from forecourt.plans.erasure import erase_customers
from forecourt.plans.fact_load import FactStore
from forecourt.plans.feature_store import FeatureStore
from forecourt.plans.file_ingest import FeedStore
from forecourt.plans.nightly import run_batch
from forecourt.plans.quarantine import replay_quarantine
from forecourt.plans.queries import churn_feature_snapshots
from forecourt.plans.reporting import (
    control_totals,
    export_statement,
    register_views,
    run_reports,
    run_statement,
)
from forecourt.plans.synchronisation import DimensionStore
from forecourt.session import get_session
from forecourt.sources import drops
from forecourt.sources.csv import read_extract
from forecourt.sources.schemas import InputError
from forecourt.sources.tables import FORMATS, RawTables, table_path, write_parquet
from forecourt.streaming.landing import load_landed_files
from forecourt.streaming.runner import TriggerConfig
from forecourt.warehouse.cleaning import registrations
from forecourt.warehouse.star import read_star

log = logging.getLogger(__name__)

EXIT_CHECK_FAILED = 1
EXIT_BAD_INPUT = 2

Command = Callable[[SparkSession, argparse.Namespace], int | None]

_ARGUMENTS = {
    "query": {
        "choices": catalog.queries(),
        "metavar": "query",
        "help": "see 'forecourt list'",
    },
    "data": {"help": "folder of raw tables"},
    "star": {"help": "folder of the batch's outputs"},
    "store": {"help": "folder that customer_360_upsert keeps the dimension in"},
    "requests": {"help": "headed CSV with the customer_id of each request"},
    "landing": {"help": "folder with one subfolder of CSV files per feed"},
    "feed": {"choices": drops.FEED_SCHEMAS},
    "model": {"help": "path of a stored churn model"},
    "statement": {"help": "Spark SQL over the star's tables and raw_campaigns"},
    "output": {"help": "folder to store tables in"},
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
    "instants": {
        "type": datetime.fromisoformat,
        "nargs": "*",
        "help": "default: 13 month starts",
    },
    "--as-of": {"type": datetime.fromisoformat, "default": rules.AS_OF},
    "--state": {
        "default": rules.AUDITED_STATE,
        "help": "state whose top spender is recorded",
    },
    "--service-days": {"type": int, "default": rules.FIRST_SERVICE_DAYS},
    "--silent-days": {"type": int, "default": rules.INACTIVE_DAYS},
    "--last-rank": {"type": int, "default": rules.TOP_RANK},
    "--shadows": {"action": "store_true", "help": "keep the events of unknown ids"},
    "--keep-missing-emails": {
        "action": "store_true",
        "help": "don't merge records without email",
    },
    "--skip-resent": {"action": "store_true", "help": "load identical files only once"},
    "--every": {"help": "keep a stream running at this interval, such as '30 seconds'"},
    "--max-files": {"type": int, "help": "most files in one batch of a stream"},
    "--output": {"help": "folder to store tables in; without it nothing is kept"},
    "--export": {"help": "path at which to store the whole result"},
    "--format": {"choices": FORMATS, "default": "parquet"},
    "--rows": {"type": int, "default": 20, "help": "rows to print"},
}


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean raw_*.csv and write the star schema and churn features as CSV."""
    merge = not args.keep_missing_emails
    run_batch(
        spark,
        args.data,
        args.output,
        args.as_of,
        shadows=args.shadows,
        merge_missing_emails=merge,
    )


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Audit the stored outputs; the exit status is 1 if a check fails."""
    report = run_audit(spark, args.star, args.as_of, args.state)
    trace_revenue_gap(spark, args.star)
    return EXIT_CHECK_FAILED if failed_checks(report) else None


def _write_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the four standard reports."""
    inputs = *read_star(spark, args.star)[:3], RawTables(spark, args.data).campaigns
    settings = (args.as_of, args.service_days, args.silent_days, args.last_rank)
    control_totals(run_reports(*inputs, args.output, *settings)).show(truncate=False)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement over the stored outputs, and print or export its result."""
    register_views(read_star(spark, args.star), RawTables(spark, args.data).campaigns)
    try:
        if args.export:
            result = export_statement(spark, args.statement, args.export, args.format)
        else:
            result = run_statement(spark, args.statement)
        result.show(args.rows, truncate=False)
    except PySparkException as error:
        raise InputError(f"The statement failed: {error}") from error


def _replay_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine or release stored facts based on the synchronised dimension."""
    store = DimensionStore(spark, args.store)
    if store.dimension().isEmpty():
        raise InputError(f"{args.store} holds no synchronised dimension")
    replay_quarantine(args.star, store.dimension(), store.records())


def _erase_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase customers, including all linked ids, from the stored star schema and quarantine."""
    clusters = identity_clusters(RawTables(spark, args.data).customers)
    erase_customers(args.star, read_extract(spark, args.requests), clusters).show(
        args.rows
    )


def _load_facts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the facts that arrived in a date range to the clean fact tables."""
    FactStore(spark, args.output).load(*_read_incremental_inputs(spark, args))


def _update_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the stored churn features with the facts that arrived in a date range."""
    FeatureStore(spark, args.output, args.as_of).update(
        *_read_incremental_inputs(spark, args)
    )


def _snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write churn feature snapshots as of midnight on past dates, preserving other snapshots."""
    churn_feature_snapshots(spark, args.data, args.output, args.instants, args.as_of)


def _ingest_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a feed's new CSV files from a landing folder."""
    landing_files = drops.read_landing_files(spark, args.landing, args.feed)
    FeedStore(spark, args.output, args.feed).load_new(
        landing_files, skip_resent=args.skip_resent
    )


def _stream_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a feed's CSV files from a landing folder as they arrive."""
    load_landed_files(
        spark,
        args.landing,
        args.feed,
        args.output,
        TriggerConfig(args.every, args.max_files),
    )


def _score_churn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the stored churn features with a saved model."""
    features = deduplicate_features(read_star(spark, args.star).churn_features)
    write_parquet(
        score_churn(features, args.model), table_path(args.output, "churn_scores")
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a batch or streaming query over a folder of raw tables and print its first rows."""
    query = catalog.queries()[args.query]
    trigger = TriggerConfig(args.every, args.max_files)
    options = {"output_dir": args.output, "as_of": args.as_of, "pace": trigger}
    kwargs = {
        name: options[name]
        for name in inspect.signature(query).parameters
        if name in options
    }
    result = query(spark, args.data, **kwargs)
    if args.output and "output_dir" not in kwargs:
        result = write_parquet(result, table_path(args.output, args.query))
    result.show(args.rows)


def _read_incremental_inputs(spark: SparkSession, args: argparse.Namespace) -> tuple:
    raw = RawTables(spark, args.data)
    load_days = DayRange(args.first_day, args.last_day)
    return registrations(raw.customers), raw.interactions, raw.transactions, load_days


_COMMANDS: dict[str, tuple[Command, str]] = {
    "batch": (_run_batch, "data output --as-of --shadows --keep-missing-emails"),
    "audit": (_run_audit, "star --as-of --state"),
    "reports": (
        _write_reports,
        "data star output --as-of --service-days --silent-days --last-rank",
    ),
    "sql": (_run_sql, "data star statement --export --format --rows"),
    "replay": (_replay_quarantine, "star store"),
    "erase": (_erase_customers, "data star requests --rows"),
    "load-facts": (_load_facts, "data output first_day last_day"),
    "update-features": (_update_features, "data output first_day last_day --as-of"),
    "snapshots": (_snapshots, "data output instants --as-of"),
    "ingest": (_ingest_feed, "landing feed output --skip-resent"),
    "watch": (_stream_feed, "landing feed output --every --max-files"),
    "score-churn": (_score_churn, "star model output"),
    "run": (_run_query, "query data --as-of --output --every --max-files --rows"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    command, _ = _COMMANDS[args.command]
    try:
        return command(get_session(f"forecourt {args.command}"), args) or 0
    except InputError as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="CRM analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries that 'run' knows.")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
