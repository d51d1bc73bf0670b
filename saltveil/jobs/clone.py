"""Clone shop tables for dry runs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.analytics.lines import filter_items_by_orders
from saltveil.functions.hashing import HASH_DIGITS, sha256
from saltveil.model.shop import SHOP_TABLES, Shop
from saltveil.operators.constraints import require_foreign_keys
from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.joins import join_lookup
from saltveil.sources.zone import Snapshot, Zone


def copy_tables(zone: Zone, tables: Mapping[str, DataFrame]) -> Snapshot:
    """Write the tables to the zone unchanged, in a single commit."""
    txn = zone.draft()
    run_concurrently(
        zone.spark, *[partial(txn.replace, name, df) for name, df in tables.items()]
    )
    return txn.commit()


def clone_sample(zone: Zone, shop: Shop, fraction: float = 1 / 8) -> Shop:
    """Copy a sample of customers with all their orders, order items and products, excluding salts.

    Sampling depends only on the hash of the customer id, so it is deterministic and unaffected by
    other customers being added or removed. The copy is committed only if its foreign keys are valid.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    max_digest = f"{int(fraction * 16**HASH_DIGITS) - 1:0{HASH_DIGITS}x}"
    txn = zone.draft()

    def write_table(name: str, df: DataFrame) -> DataFrame:
        txn.replace(name, df.select(*shop.table(name).columns))
        return txn.read(name)

    customers = write_table(
        "customers", shop.customers.filter(sha256(F.col("customer_id")) <= max_digest)
    )
    sampled_ids = customers.select("customer_id")
    orders = write_table(
        "orders",
        join_lookup(
            shop.orders, sampled_ids, "customer_id", "left_semi", spread_by=["order_id"]
        ),
    )
    order_items = join_lookup(
        filter_items_by_orders(orders, shop.order_items),
        shop.products.select("product_id"),
        "product_id",
        "left_semi",
        spread_by=["order_id"],
        skew_from=shop.order_items,
    )
    sold_product_ids = (
        write_table("order_items", order_items).select("product_id").distinct()
    )
    write_table(
        "products", shop.products.join(sold_product_ids, "product_id", "left_semi")
    )

    require_foreign_keys(Shop(txn.read).tables(), SHOP_TABLES)
    return Shop(txn.commit().read)
