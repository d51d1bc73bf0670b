"""Command-line interface with one command per job. Exits with status 1 if a job or check fails."""

import json
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from saltveil.audits.leaks import build_contact_index, extract_sensitive_values
from saltveil.errors import AuditFailedError, SaltveilError
from saltveil.jobs import (
    analyst,
    clone,
    erase,
    gate,
    load,
    merge,
    publish,
    rollout,
    rotate,
    summaries,
    validate,
)
from saltveil.jobs.deployment import Deployment
from saltveil.jobs.extract import extract_tables
from saltveil.jobs.upkeep import run_maintenance
from saltveil.model import catalog, shop
from saltveil.model.policy import Policy
from saltveil.model.tables import TableSpec
from saltveil.queries.index import all_queries
from saltveil.session import build_session
from saltveil.sources.exports import read_exports
from saltveil.sources.extracts import (
    extract_path,
    read_extract,
    read_shop,
    read_table,
    read_undeclared,
)
from saltveil.sources.jdbc import Connection, read_jdbc
from saltveil.sources.zone import Zone
from saltveil.streaming import curation, monitors, totals
from saltveil.streaming.runner import StreamSourceConfig

STREAMS = (
    "tickets",
    "customers",
    "orders",
    "category-revenue",
    "order-totals",
    "intake-monitor",
    "leak-monitor",
)

OPTIONS = {
    "--extracts": {
        "required": True,
        "help": "folder with one <table>.parquet per extract",
    },
    "--raw": {
        "required": True,
        "help": "the raw zone; a folder of extracts will do where it is only read",
    },
    "--private": {
        "required": True,
        "help": "location for salts, staging, quarantine and reports",
    },
    "--curated": {"required": True, "help": "the zone that analysts read"},
    "--target": {"required": True, "help": "location to write to"},
    "--catalog": {"required": True, "help": "folder with the exported catalogs"},
    "--inbox": {"required": True, "help": "Parquet file or folder of order records"},
    "--feed": {"required": True, "help": "Parquet file or folder of customer changes"},
    "--merged-feed": {
        "help": "Parquet file or folder of the customer changes that have been merged"
    },
    "--declarations": {
        "required": True,
        "type": Path,
        "help": "JSON list of tables, each with name, columns and key",
    },
    "--policies": {
        "required": True,
        "type": Path,
        "help": "JSON object with a policy for each table",
    },
    "--salts": {"help": "Parquet file or folder of salts that are already in use"},
    "--output": {
        "help": "new folder for the whole result as Parquet; otherwise the first rows are printed"
    },
    "--into": {"required": True, "choices": list(shop.SHOP_TABLES)},
    "--rows": {
        "required": True,
        "help": "Parquet file or folder of the rows to insert",
    },
    "--serial-order": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN",
        "help": "assign new ids in this order",
    },
    "--fraction": {
        "type": float,
        "default": 1 / 8,
        "help": "share of the customers to copy",
    },
    "--url": {"required": True, "help": "JDBC URL, without credentials"},
    "--user": {"help": "database user"},
    "--password-env": {
        "help": "name of the environment variable that holds the password"
    },
    "--schema": {
        "default": catalog.RAW_SCHEMA,
        "help": "database schema of the shop tables",
    },
    "--ranges": {"type": int, "default": 8, "help": "key ranges to read in parallel"},
    "--table": {
        "required": True,
        "metavar": "NAME=PATH",
        "help": "a raw Parquet table and its name",
    },
    "--tables": {
        "required": True,
        "nargs": "+",
        "metavar": "NAME=PATH",
        "help": "the raw Parquet tables",
    },
    "--others": {
        "nargs": "*",
        "default": [],
        "metavar": "NAME=PATH",
        "help": "raw form of other hashed tables",
    },
    "--policy": {
        "required": True,
        "type": Path,
        "help": "JSON file with keep, hash, length and entity",
    },
    "--approve": {"action": "store_true", "help": "publish if the dry run passes"},
    "--database": {
        "required": True,
        "type": int,
        "help": "database_id in the exported catalogs",
    },
    "--arrivals": {
        "required": True,
        "help": "folder with one <feed>.parquet folder per feed",
    },
    "--progress": {
        "required": True,
        "help": "this job's checkpoint folder, on shared storage",
    },
    "--every": {
        "help": "time between batches, such as '1 minute'; otherwise catch up and stop"
    },
    "zone": {"help": "location of a zone"},
    "statement": {"help": "one SQL query"},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
}

Command = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options)
        return handler

    return register


def _build_deployment(spark: SparkSession, args: Namespace) -> Deployment:
    return Deployment(spark, args.private, args.curated)


def _build_connection(args: Namespace) -> Connection:
    credentials = {
        "user": args.user,
        "password": os.environ[args.password_env] if args.password_env else None,
    }
    return Connection(
        args.url, {name: value for name, value in credentials.items() if value}
    )


def _read_contact_values(spark: SparkSession, args: Namespace) -> DataFrame:
    return extract_sensitive_values(
        (read_shop(spark, args.raw).customers, shop.CONTACT_COLUMNS)
    )


def _read_named_tables(
    spark: SparkSession, arguments: Sequence[str]
) -> dict[str, DataFrame]:
    return {
        name: read_undeclared(spark, path)
        for name, path in (argument.split("=", 1) for argument in arguments)
    }


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


@command(
    "extract", "--url", "--user", "--password-env", "--schema", "--ranges", "--extracts"
)
def _extract(spark: SparkSession, args: Namespace) -> None:
    """Copy the four shop tables from a relational database into a new folder of extracts."""
    connection = _build_connection(args)
    for name, spec in shop.SHOP_TABLES.items():
        df = read_jdbc(spark, connection, f"{args.schema}.{name}", spec, args.ranges)
        df.write.parquet(extract_path(args.extracts, spec))


@command(
    "extract-tables",
    "--url",
    "--user",
    "--password-env",
    "--declarations",
    "--ranges",
    "--raw",
)
def _extract_tables(spark: SparkSession, args: Namespace) -> None:
    """Copy the declared tables from a relational database into the raw zone, and check their row counts."""
    specs = [
        TableSpec(**declaration)
        for declaration in json.loads(args.declarations.read_text())
    ]
    extract_tables(Zone(spark, args.raw), _build_connection(args), specs, args.ranges)


@command("load", "--extracts", "--raw")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the raw zone from extracts, quarantining orphan rows."""
    load.replace_tables(
        Zone(spark, args.raw), read_shop(spark, args.extracts).tables()
    ).show()


@command("insert", "--raw", "--into", "--rows", "--serial-order")
def _insert(spark: SparkSession, args: Namespace) -> None:
    """Atomically insert rows into one table of the raw zone."""
    zone = Zone(spark, args.raw)
    df = read_undeclared(spark, args.rows)
    print(
        f"inserted {load.insert_rows(zone, shop.SHOP_TABLES[args.into], df, args.serial_order)} rows"
    )


@command("append-batches", "--raw", "--inbox")
def _append_batches(spark: SparkSession, args: Namespace) -> None:
    """Append each batch of orders to the raw zone atomically."""
    zone = Zone(spark, args.raw)
    inbox = read_table(spark, args.inbox, shop.ORDER_INBOX)
    load.append_batches(zone, inbox, zone.read("customers")).groupBy(
        "outcome"
    ).count().show()


@command("insert-orders", "--raw", "--inbox")
def _insert_orders(spark: SparkSession, args: Namespace) -> None:
    """Insert valid new orders into the raw zone and quarantine the other records."""
    zone = Zone(spark, args.raw)
    inbox = read_table(spark, args.inbox, shop.ORDER_INBOX)
    load.insert_or_quarantine(zone, inbox, zone.read("customers")).groupBy(
        "outcome"
    ).count().show()


@command("clone", "--raw", "--target", "--fraction")
def _clone(spark: SparkSession, args: Namespace) -> None:
    """Copy a sample of customers and their related rows for dry runs."""
    clone.clone_sample(
        Zone(spark, args.target), read_shop(spark, args.raw), args.fraction
    )


@command("publish", "--raw", "--private", "--curated", "--salts")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Mask, audit and publish the four shop tables."""
    deployment = _build_deployment(spark, args)
    if args.salts:
        deployment.salts().adopt(read_table(spark, args.salts, shop.SALT_KEYS))
    print(f"published version {publish.publish_shop(deployment, args.raw).version}")


@command("publish-tables", "--tables", "--policies", "--raw", "--private", "--curated")
def _publish_tables(spark: SparkSession, args: Namespace) -> None:
    """Mask, audit and publish custom tables together, each with its own policy."""
    policies = {
        name: Policy.from_dict(settings)
        for name, settings in json.loads(args.policies.read_text()).items()
    }
    tables = _read_named_tables(spark, args.tables)
    contact_values = _read_contact_values(spark, args)
    result = publish.publish(
        _build_deployment(spark, args), tables, policies, sensitive=contact_values
    )
    print(f"published version {result.version}")


@command(
    "rollout", "--table", "--policy", "--raw", "--private", "--curated", "--approve"
)
def _rollout(spark: SparkSession, args: Namespace) -> None:
    """Dry-run a policy on a custom table, and publish it if it passes and is approved."""
    ((name, df),) = _read_named_tables(spark, [args.table]).items()
    policy = Policy.from_dict(json.loads(args.policy.read_text()))
    contact_values = _read_contact_values(spark, args)
    result = rollout.run_rollout(
        _build_deployment(spark, args),
        name,
        df,
        policy,
        contact_values,
        lambda _: args.approve,
    )
    print(json.dumps(result._asdict()))
    if result.outcome in ("drift", "leak"):
        raise AuditFailedError(f"the rollout of {name} stopped: {result.outcome}")


@command(
    "publish-drafts",
    "--catalog",
    "--database",
    "--tables",
    "--raw",
    "--private",
    "--curated",
)
def _publish_drafts(spark: SparkSession, args: Namespace) -> None:
    """Publish one database's tables, named SCHEMA.TABLE, using policies derived from its draft views."""
    exports = read_exports(spark, args.catalog, args.database)
    tables = _read_named_tables(spark, args.tables)
    outcomes = rollout.publish_database(
        _build_deployment(spark, args),
        exports,
        tables,
        _read_contact_values(spark, args),
    )
    outcomes.show(outcomes.count(), truncate=False)
    if not outcomes.filter("outcome NOT IN ('published', 'no_data')").isEmpty():
        raise AuditFailedError("some drafts were refused")


@command("merge-orders", "--inbox", "--private", "--curated")
def _merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Merge new and amended orders into the curated zone."""
    merge.merge_orders(
        _build_deployment(spark, args), read_table(spark, args.inbox, shop.ORDER_INBOX)
    )


@command("merge-customers", "--feed", "--private", "--curated")
def _merge_customers(spark: SparkSession, args: Namespace) -> None:
    """Apply customer inserts, updates and deletes to the curated zone."""
    merge.merge_customers(
        _build_deployment(spark, args), read_table(spark, args.feed, shop.CUSTOMER_FEED)
    )


@command("rotate-salts", "--raw", "--private", "--curated", "--merged-feed", "--others")
def _rotate_salts(spark: SparkSession, args: Namespace) -> None:
    """Replace malformed and shared salts, and re-hash the rows that used them."""
    customers = read_shop(spark, args.raw).customers
    if args.merged_feed:
        customers = merge.current_customers(
            customers, read_table(spark, args.merged_feed, shop.CUSTOMER_FEED)
        )
    raw_tables = {"customers": customers, **_read_named_tables(spark, args.others)}
    rotation = rotate.rotate_salts(_build_deployment(spark, args), raw_tables)
    print(f"rotated {rotation.ids.count()} salts")
    if rotation.files_to_purge:
        print(
            "old hashes remain until these superseded files are deleted:",
            *rotation.files_to_purge,
            sep="\n",
        )


@command("erase", "--feed", "--private", "--curated")
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase deleted customers. Fails with a list of superseded files if any still contain their ids."""
    deleted_customers = erase.get_deleted_customers(
        read_table(spark, args.feed, shop.CUSTOMER_FEED)
    )
    erase.erase(_build_deployment(spark, args), deleted_customers).require_complete()


@command("maintain", "--feed", "--raw", "--private", "--curated", "--others")
def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Merge customer changes, rotate unsafe salts and erase deleted customers. Fails while old files remain."""
    feed = read_table(spark, args.feed, shop.CUSTOMER_FEED)
    other_tables = _read_named_tables(spark, args.others)
    files_to_purge = run_maintenance(
        _build_deployment(spark, args), args.raw, feed, other_tables
    )
    if files_to_purge:
        listing = "\n".join(files_to_purge)
        raise AuditFailedError(
            f"old hashes or erased ids remain until these superseded files are deleted:\n{listing}"
        )


@command("superseded", "zone")
def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the files and folders that a zone's latest version does not use. Nothing is deleted."""
    for path in Zone(spark, args.zone).superseded():
        print(path)


@command("monthly-revenue", "--raw", "--inbox", "--target")
def _refresh_monthly_revenue(spark: SparkSession, args: Namespace) -> None:
    """Refresh the monthly revenue table from an order inbox, building it first if it does not exist."""
    zone = Zone(spark, args.target)
    raw = read_shop(spark, args.raw)
    if summaries.MONTHLY_REVENUE not in zone.current():
        summaries.build_monthly_revenue(zone, raw)
    summaries.refresh_monthly_revenue(
        zone, raw, read_table(spark, args.inbox, shop.ORDER_INBOX)
    )


@command("export", "--curated", "--target")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export monthly aggregates, suppressing values based on too few customers."""
    summaries.export_aggregates(read_shop(spark, args.curated), args.target)


@command("sql", "statement", "--curated", "--output")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query on the curated zone. Unqualified table names resolve to the masked tables."""
    _write_or_show(analyst.run_statement(spark, args.curated, args.statement), args)


@command("validate", "--raw", "--salts")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Dry-run a full deployment in a temporary location and validate the result."""
    salts = read_table(spark, args.salts, shop.SALT_KEYS) if args.salts else None
    report = validate.validate(read_shop(spark, args.raw), salts)
    report.show(truncate=False, vertical=True)
    if not report.first()["passed"]:
        raise AuditFailedError(
            "the curated layer has malformed hashes or forbidden columns"
        )


@command("gate", "--catalog", "--target")
def _gate(spark: SparkSession, args: Namespace) -> None:
    """Audit every database's curated layer and write the findings. Fails if any database does not pass."""
    specs = (
        catalog.CATALOG_COLUMNS,
        catalog.VIEW_COLUMNS,
        catalog.ROLE_GRANTS,
        catalog.ROLE_MEMBERS,
    )
    results = gate.run_gate(
        Zone(spark, args.target),
        *[read_extract(spark, args.catalog, spec) for spec in specs],
    )
    failed_count = results.filter("NOT passed").count()
    if failed_count:
        raise AuditFailedError(
            f"{failed_count} databases failed; see {gate.GATE_REPORT} in {args.target}"
        )


@command(
    "stream",
    "stream",
    "--arrivals",
    "--progress",
    "--every",
    "--raw",
    "--private",
    "--curated",
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run one streaming job. The two monitors write to the private location."""
    deployment = _build_deployment(spark, args)
    raw = read_shop(spark, args.raw)
    source_config = StreamSourceConfig(args.arrivals, args.progress, every=args.every)
    curated_zone = deployment.curated
    monitor_zone = Zone(spark, str(deployment.private / "monitors" / args.stream))
    launchers = {
        "tickets": lambda: curation.start_curation(
            deployment, source_config, shop.SUPPORT_TICKETS, shop.TICKET_POLICY
        ),
        "customers": lambda: curation.start_customer_changes(deployment, source_config),
        "orders": lambda: curation.start_order_intake(
            deployment, source_config, raw.customers
        ),
        "category-revenue": lambda: totals.start_category_revenue(
            curated_zone, source_config, raw.orders, raw.products
        ),
        "order-totals": lambda: totals.start_order_totals(
            curated_zone, source_config, raw.products
        ),
        "intake-monitor": lambda: monitors.start_intake_monitor(
            monitor_zone, source_config
        ),
        "leak-monitor": lambda: monitors.start_leak_monitor(
            monitor_zone,
            source_config,
            shop.SUPPORT_TICKETS,
            shop.MONITORED_TICKET_COLUMNS,
            build_contact_index(raw.customers).persist(),
        ),
    }
    launchers[args.stream]().awaitTermination()


@command("run", "query", "--extracts", "--output")
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report, audit, model or dry run on a folder of extracts."""
    _write_or_show(all_queries()[args.query](spark, args.extracts), args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="saltveil",
        description="Pseudonymize tables, audit them and analyse orders on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    try:
        args.run(build_session(), args)
    except SaltveilError as error:
        print(f"saltveil: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        print(f"saltveil: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    return 0
