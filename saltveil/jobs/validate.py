"""End-to-end validation: load the shop, run the standard queries, then publish and audit the output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.analytics.customers import top_by_orders, top_by_revenue
from saltveil.analytics.revenue import revenue_summary
from saltveil.errors import AuditFailedError
from saltveil.jobs.clone import copy_tables
from saltveil.jobs.deployment import Deployment
from saltveil.jobs.publish import (
    FORBIDDEN_COLUMN,
    MALFORMED_HASH,
    audit_masked,
    publish_shop,
    violations,
)
from saltveil.model.shop import SHOP_POLICIES, Shop
from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.frames import literal_frame
from saltveil.plans.joins import sample_for_joins
from saltveil.plans.scratch import Scratch
from saltveil.sources.zone import MANIFESTS, Zone

REPORT_SCHEMA = """
    orders_visible bigint, top_by_orders string, top_by_revenue string,
    revenue_all decimal(38,2), revenue_completed decimal(38,2),
    curated_customers bigint, malformed_hashes bigint, forbidden_columns bigint, passed boolean
"""


def validate(shop: Shop, salts: DataFrame | None = None) -> DataFrame:
    """Run a full deployment in a temporary location and return a single-row validation report.

    Pass ``salts`` to reuse existing salts. The location, including its copy of the raw data, is deleted afterwards.
    """
    spark = shop.customers.sparkSession
    with Scratch(spark) as scratch:
        raw_path = scratch.path("raw")
        raw_snapshot = copy_tables(Zone(spark, raw_path), shop.tables())
        shop_copy = Shop(raw_snapshot.read)
        order_count = raw_snapshot.count("orders")
        deployment = Deployment(spark, scratch.path("private"), scratch.path("curated"))

        def run_revenue_queries() -> list:
            prices = shop_copy.products.select("product_id", "unit_price")
            sample_for_joins(
                shop_copy.order_items,
                {"order_id": shop_copy.orders.select("order_id"), "product_id": prices},
            )
            return run_concurrently(
                spark,
                lambda: _get_top_name(top_by_revenue(shop_copy, k=1)),
                lambda: revenue_summary(shop_copy).first(),
            )

        def publish_and_audit() -> tuple[int, int, int]:
            if salts is not None:
                deployment.salts().adopt(salts)
            publish_shop(deployment, raw_path)
            return inspect_curated(deployment.curated)

        (
            top_name_by_orders,
            (top_name_by_revenue, revenue),
            (customer_count, malformed_count, forbidden_count),
        ) = run_concurrently(
            spark,
            lambda: _get_top_name(top_by_orders(shop_copy, k=1)),
            run_revenue_queries,
            publish_and_audit,
        )
    report = (
        order_count,
        top_name_by_orders,
        top_name_by_revenue,
        *revenue,
        customer_count,
        malformed_count,
        forbidden_count,
        not (malformed_count or forbidden_count),
    )
    return literal_frame(spark, [report], REPORT_SCHEMA)


def _get_top_name(ranked_df: DataFrame) -> str | None:
    top_row = ranked_df.first()
    return top_row["name"] if top_row else None


def inspect_curated(curated: Zone) -> tuple[int, int, int]:
    """Count the customers, malformed hashes and forbidden columns in a zone that was published once.

    Scans the files directly instead of using the manifest, since anyone with access to the location can
    read any of them. Raises ``AuditFailedError`` if it contains anything besides manifests and the four masked tables.
    """
    unexpected_entries = set(curated.root.names()) - {MANIFESTS, *SHOP_POLICIES}
    if unexpected_entries:
        raise AuditFailedError(
            f"the curated location also holds: {', '.join(sorted(unexpected_entries))}"
        )

    def read_all_files(table: str) -> DataFrame:
        return curated.spark.read.parquet(
            str(curated.root / table), recursiveFileLookup=True, mergeSchema=True
        )

    tables = {table: read_all_files(table) for table in SHOP_POLICIES}
    findings = audit_masked(tables, SHOP_POLICIES)
    customer_count, null_hash_count = (
        tables["customers"]
        .agg(F.count("*"), F.count_if(F.isnull("email_hash")))
        .first()
    )
    return (
        customer_count,
        null_hash_count + violations(findings, MALFORMED_HASH),
        violations(findings, FORBIDDEN_COLUMN),
    )
