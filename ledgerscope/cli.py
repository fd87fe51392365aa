"""Load, query and publish a stored ledger from the command line."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from ledgerscope import schemas
from ledgerscope.plans.audit.changes import delete_where, update_where
from ledgerscope.plans.audit.closing import close_period
from ledgerscope.plans.audit.corrections import merge_corrections
from ledgerscope.plans.ingest.database import load_csv_into_database
from ledgerscope.plans.ingest.drift import compute_stability_indexes
from ledgerscope.plans.ingest.load import OnUnstorable, load_csv
from ledgerscope.plans.ingest.quality import table_counts
from ledgerscope.plans.ingest.register import load_new_deliveries
from ledgerscope.plans.kpis.catalog import LedgerCatalog
from ledgerscope.plans.kpis.dashboard import publish_dashboard
from ledgerscope.plans.kpis.snapshots import MAX_AGE_SECONDS, KpiSnapshots
from ledgerscope.plans.kpis.views import KPI_VIEWS
from ledgerscope.plans.scoring.routine import call_score_routine, define_score_routine
from ledgerscope.session import build_session
from ledgerscope.sources import jdbc
from ledgerscope.sources.ledger import Ledger
from ledgerscope.streaming.ingest import incremental_csv_load, incremental_load


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it to `--output`."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerscope").setLevel(logging.INFO)
    spark = build_session()
    subject = Ledger(spark, options.ledger) if "ledger" in options else spark
    result = options.command(subject, options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _load(ledger: Ledger, options: argparse.Namespace) -> DataFrame:
    """Load CSV deliveries, and report on each."""
    policy = OnUnstorable(options.on_unstorable)
    load = load_csv(
        ledger,
        options.location,
        policy,
        load_key=options.load_key,
        multi_line=options.multi_line,
    )
    return load.deliveries.orderBy("batch_id")


def _register(ledger: Ledger, options: argparse.Namespace) -> DataFrame:
    """Load the CSV deliveries that are not yet registered, and show the whole register."""
    register = load_new_deliveries(
        ledger, options.location, multi_line=options.multi_line
    )
    return register.orderBy("file_id")


def _load_database(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load CSV deliveries into a database table, and report on each."""
    target = (_get_database(spark), options.table)
    load = load_csv_into_database(
        spark,
        options.location,
        *target,
        load_key=options.load_key,
        multi_line=options.multi_line,
    )
    return load.deliveries.orderBy("batch_id")


def _drift(ledger: Ledger, options: argparse.Namespace) -> DataFrame:
    """Compare each delivery of a Parquet feed with the ledger, the least similar first."""
    feed = ledger.spark.read.schema(schemas.FEED).parquet(options.location)
    return compute_stability_indexes(feed, ledger.transactions()).orderBy(
        desc("stability_index")
    )


def _close(ledger: Ledger, options: argparse.Namespace) -> DataFrame:
    """Write the ledger that closes a period, and show its reconciled movements."""
    feed = ledger.spark.read.schema(schemas.FEED).parquet(options.feed)
    changes = ledger.spark.read.schema(schemas.CHANGES).parquet(options.corrections)
    movements = close_period(ledger.transactions(), feed, changes, options.closing)
    return movements.orderBy("simulated_day", "type", "movement")


def _follow(ledger: Ledger, options: argparse.Namespace) -> DataFrame:
    """Load the files that have arrived since the last run."""
    make_job = incremental_csv_load if options.format == "csv" else incremental_load
    job = make_job(ledger.spark, options.location, options.files_per_trigger)
    job.start(ledger, options.every).awaitTermination()
    return table_counts(ledger.transactions())


def _sql(ledger: Ledger, options: argparse.Namespace) -> DataFrame:
    """Query the tables, the vw_ views and the score routine."""
    return LedgerCatalog(ledger).sql(options.text)


def _score(ledger: Ledger, options: argparse.Namespace) -> DataFrame:
    """Score one account."""
    define_score_routine(ledger.transactions())
    return call_score_routine(ledger.spark, options.account)


def _dashboard(ledger: Ledger, options: argparse.Namespace) -> DataFrame:
    """Publish the dashboard's tables, and show the headline figures."""
    return publish_dashboard(ledger.transactions(), options.location).read(
        "headline_kpis"
    )


def _kpi(ledger: Ledger, options: argparse.Namespace) -> DataFrame:
    """Show a KPI view from its stored snapshot, recomputing it if that is stale."""
    return (
        KpiSnapshots.of(ledger, options.max_age).read(options.view, options.force).rows
    )


def _export(ledger: Ledger, options: argparse.Namespace) -> DataFrame:
    """Copy the transactions that a database table lacks into it, and count its rows."""
    database = _get_database(ledger.spark)
    jdbc.write_ledger(ledger.transactions(), database, options.table)
    return table_counts(jdbc.read_ledger(ledger.spark, database, options.table))


def _update(ledger: Ledger, options: argparse.Namespace) -> DataFrame:
    """Update the rows that meet a SQL condition, under audit."""
    assignments = {column: expr(value) for column, value in options.set}
    return update_where(ledger, expr(options.where), assignments, options.change_key)


def _delete(ledger: Ledger, options: argparse.Namespace) -> DataFrame:
    """Delete the rows that meet a SQL condition, under audit."""
    return delete_where(ledger, expr(options.where), options.change_key)


def _correct(ledger: Ledger, options: argparse.Namespace) -> DataFrame:
    """Merge a Parquet queue of corrections, under audit."""
    changes = ledger.spark.read.schema(schemas.CHANGES).parquet(options.location)
    return merge_corrections(ledger, changes)


def _get_database(spark: SparkSession) -> jdbc.Database:
    if not spark.conf.get(f"{jdbc.SETTINGS_PREFIX}url", None):
        raise SystemExit(f"set {jdbc.SETTINGS_PREFIX}url to the database")
    return jdbc.Database.from_settings(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerscope", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command, on_ledger: bool = True) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        sub = commands.add_parser(name, help=command.__doc__)
        sub.set_defaults(command=command)
        if on_ledger:
            sub.add_argument("ledger", help="the ledger's folder, created if absent")
        sub.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        sub.add_argument("--show", type=int, default=50, help="rows to show otherwise")
        return sub

    load = add(_load)
    load_database = add(_load_database, on_ledger=False)
    for loader in (load, load_database, add(_register)):
        loader.add_argument("location", help="a CSV file, or a folder of them")
        loader.add_argument(
            "--multi-line", action="store_true", help="allow quoted line breaks"
        )
    load_database.add_argument("table", help="the database table, created if absent")
    load_database.add_argument("--load-key", help="a rerun under it resumes the load")
    load.add_argument(
        "--load-key", help="commit in groups; a rerun under it resumes the load"
    )
    load.add_argument(
        "--on-unstorable",
        choices=[policy.value for policy in OnUnstorable],
        default=OnUnstorable.SKIP_DELIVERY.value,
    )

    follow = add(_follow)
    follow.add_argument("location", help="the folder in which feed files arrive")
    follow.add_argument("--format", choices=["csv", "parquet"], default="csv")
    follow.add_argument(
        "--every", help='keep running and poll at this interval, e.g. "1 minute"'
    )
    follow.add_argument("--files-per-trigger", type=int)

    kpi = add(_kpi)
    kpi.add_argument("view", choices=KPI_VIEWS)
    kpi.add_argument(
        "--max-age", type=float, default=MAX_AGE_SECONDS, help="in seconds"
    )
    kpi.add_argument("--force", action="store_true", help="discard all snapshots first")

    close = add(_close)
    close.add_argument("feed", help="the period's records, as Parquet")
    close.add_argument("corrections", help="the period's corrections, as Parquet")
    close.add_argument("closing", help="the folder of the closing ledger")

    add(_drift).add_argument("location", help="the feed")
    add(_export).add_argument("table", help="the database table, created if absent")
    add(_sql).add_argument("text")
    add(_score).add_argument("account")
    add(_dashboard).add_argument(
        "location", help="the folder of the dashboard's tables"
    )
    add(_correct).add_argument("location", help="the corrections")

    update, delete = add(_update), add(_delete)
    update.add_argument(
        "--set", nargs=2, action="append", required=True, metavar=("COLUMN", "SQL")
    )
    for change in (update, delete):
        change.add_argument("--where", required=True)
        change.add_argument(
            "--change-key", required=True, help="a rerun under it changes nothing"
        )
    return parser
