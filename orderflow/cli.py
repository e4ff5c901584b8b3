"""The command line: ``python -m orderflow --help``."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from orderflow.jobs.load import backfill_orders
from orderflow.jobs.publish import publish_checkouts
from orderflow.jobs.snapshot import publish_dashboard
from orderflow.plans.registry import all_queries
from orderflow.schema import SHOP_TABLES
from orderflow.session import build_session
from orderflow.sources.database import Database
from orderflow.sources.shop import CATALOG, ShopData
from orderflow.sources.store import TableStore
from orderflow.sources.topic import KAFKA, Start, read_order_stream
from orderflow.streaming.alerts import PriceAlerts
from orderflow.streaming.archive import archive_messages
from orderflow.streaming.charts import CategoryRevenue, CountryOrders, HourlyOrders
from orderflow.streaming.dashboard import LiveDashboard
from orderflow.streaming.hot_keys import HotKeys
from orderflow.streaming.ingest import ingest_orders
from orderflow.streaming.job import UNTIL_CAUGHT_UP, Trigger
from orderflow.streaming.payments import PaymentMatching
from orderflow.streaming.sessions import CustomerSessions
from orderflow.streaming.trending import TrendingProducts

LIVE_VIEWS = {
    "dashboard": LiveDashboard,
    "hourly-orders": HourlyOrders,
    "category-revenue": CategoryRevenue,
    "country-orders": CountryOrders,
    "sessions": CustomerSessions,
    "payments": PaymentMatching,
    "trending": TrendingProducts,
    "hot-keys": HotKeys,
}


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_trigger(args: Namespace) -> Trigger | None:
    if args.once:
        return UNTIL_CAUGHT_UP
    return {"processingTime": args.every} if args.every else None


def _read_stream(args: Namespace) -> DataFrame:
    return read_order_stream(
        _get_spark_session(),
        args.format,
        dict(args.option),
        args.start,
        state_folder=args.target,
    )


def _build_database(args: Namespace) -> Database:
    password = (
        {"password": os.environ["PGPASSWORD"]} if "PGPASSWORD" in os.environ else {}
    )
    return Database(
        _get_spark_session(), args.jdbc_url, password | dict(args.jdbc_property)
    )


def ingest(args: Namespace) -> None:
    """Keep the customers, orders and order items tables current from the topic."""
    database = _build_database(args) if args.jdbc_url else None
    query = ingest_orders(
        _get_spark_session(),
        args.format,
        dict(args.option),
        args.target,
        args.start,
        _build_trigger(args),
        database,
    )
    query.awaitTermination()


def follow(args: Namespace) -> None:
    """Keep a live view current from the topic. The dashboard view also ingests the tables."""
    job = LIVE_VIEWS[args.view](TableStore(_get_spark_session(), args.target))
    job.start(_read_stream(args), _build_trigger(args)).awaitTermination()


def alerts(args: Namespace) -> None:
    """Check the topic's order lines against the catalog."""
    job = PriceAlerts(
        TableStore(_get_spark_session(), args.target),
        _get_spark_session().read.schema(CATALOG).parquet(args.catalog),
    )
    job.start(_read_stream(args), _build_trigger(args)).awaitTermination()


def archive(args: Namespace) -> None:
    """Archive every raw message of the topic once, by day."""
    archive_messages(
        _read_stream(args), args.target, _build_trigger(args)
    ).awaitTermination()


def show(args: Namespace) -> None:
    """Print the current result of a live view."""
    LIVE_VIEWS[args.view](TableStore(_get_spark_session(), args.target)).result().show(
        args.rows, truncate=False
    )


def backfill(args: Namespace) -> None:
    """Merge a folder of message files into the tables and report what changed."""
    existing = (
        ShopData(_get_spark_session(), args.existing).table_paths
        if args.existing
        else None
    )
    backfill_orders(_get_spark_session(), args.messages, args.target, existing).show()


def compact(args: Namespace) -> None:
    """Rewrite the tables so that reading them is a plain scan. Stop the ingest first."""
    TableStore(_get_spark_session(), args.target).compact(SHOP_TABLES)


def export(args: Namespace) -> None:
    """Bring a database up to the tables' newest commit, as after a backfill. Stop the ingest first."""
    tables = TableStore(_get_spark_session(), args.tables).snapshot()
    database = _build_database(args)
    database.create_tables(SHOP_TABLES)
    database.upsert({table: tables.read_versioned(table) for table in SHOP_TABLES})


def dashboard(args: Namespace) -> None:
    """Publish the eight dashboard metrics from the tables' newest commit."""
    shop = ShopData(_get_spark_session(), args.tables)
    publish_dashboard(
        shop.customers,
        shop.orders,
        shop.order_items,
        TableStore(shop.spark, args.target),
        args.day,
    )


def publish(args: Namespace) -> None:
    """Price a data folder's checkouts and publish them to the topic."""
    shop = ShopData(_get_spark_session(), args.folder)
    publish_checkouts(
        shop.checkouts,
        shop.checkout_lines,
        shop.shoppers,
        shop.catalog,
        args.format,
        dict(args.option),
    )


def queries(args: Namespace) -> None:
    """List the ready-made queries."""
    for name, plan in all_queries().items():
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")


def query(args: Namespace) -> None:
    """Run a ready-made query over a data folder or over the target of an ingest."""
    plan = all_queries()[args.name]
    given = {
        name: getattr(args, name) for name in ("day", "target") if getattr(args, name)
    }
    if unknown := given.keys() - inspect.signature(plan).parameters.keys():
        raise SystemExit(f"{args.name} takes no --{min(unknown)}")
    result = plan(_get_spark_session(), args.folder, **given)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _start(text: str) -> Start:
    if text in ("earliest", "latest"):
        return text
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="orderflow", description="Order ingestion and sales analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    settings = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def command(
        run: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    topic, stream, target, login, view, printed = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    topic.add_argument(
        "--format",
        default=KAFKA,
        help="kafka (default) or a file format such as parquet",
    )
    topic.add_argument(
        "--option",
        help="a Spark option of that format, such as path=/data/topic",
        **settings,
    )
    stream.add_argument(
        "--start",
        type=_start,
        default="earliest",
        help="earliest (default), latest or an ISO time",
    )
    pace = stream.add_mutually_exclusive_group()
    pace.add_argument(
        "--every", metavar="INTERVAL", help="time between batches, such as '1 minute'"
    )
    pace.add_argument(
        "--once", action="store_true", help="take in what has arrived, then stop"
    )
    target.add_argument(
        "--target", required=True, help="the job's own folder on shared storage"
    )
    login.add_argument(
        "--jdbc-property",
        help="such as user=shop; the password comes from PGPASSWORD",
        **settings,
    )
    view.add_argument("view", choices=LIVE_VIEWS)
    printed.add_argument("--rows", type=int, default=50, help="how many rows to print")

    command(ingest, topic, stream, target, login).add_argument(
        "--jdbc-url", help="also upsert into this database"
    )
    command(follow, view, topic, stream, target)
    command(alerts, topic, stream, target).add_argument(
        "--catalog", required=True, help="the catalog as Parquet"
    )
    command(archive, topic, stream, target)
    command(show, view, target, printed)
    backfilling = command(backfill, target)
    backfilling.add_argument("messages")
    backfilling.add_argument(
        "--existing", help="a data folder whose stored tables a new target starts from"
    )
    command(compact, target)
    exporting = command(export, login)
    exporting.add_argument("tables", help="the target of an ingest or backfill")
    exporting.add_argument("--jdbc-url", required=True)
    snapshot = command(dashboard, target)
    snapshot.add_argument(
        "tables", help="a data folder, or the target of an ingest or backfill"
    )
    snapshot.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the day of the average order value; default today",
    )
    command(publish, topic).add_argument("folder")
    command(queries)
    running = command(query, printed)
    running.add_argument("name", choices=all_queries(), metavar="name")
    running.add_argument("folder")
    running.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the reporting day or cutoff, if the query has one",
    )
    running.add_argument(
        "--target", help="where a query that is a job writes; default scratch space"
    )
    running.add_argument(
        "--output", help="write the result to this new folder instead of printing it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderflow").setLevel(logging.INFO)
    args.run(args)
