"""Run all maintenance steps for a published zone, ordered so that no step reverts another."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from saltveil.jobs.deployment import Deployment, get_hashed_tables
from saltveil.jobs.erase import get_deleted_customers, erase
from saltveil.jobs.merge import CUSTOMER_CHANGES, current_customers, merge_customers
from saltveil.jobs.rotate import rotate_salts
from saltveil.model.shop import SHOP_POLICIES
from saltveil.operators.constraints import require_no_violations
from saltveil.operators.masking import curate
from saltveil.plans.scratch import Scratch
from saltveil.sources.extracts import read_shop


def run_maintenance(
    deployment: Deployment,
    raw_path: str,
    feed: DataFrame,
    other_raw_tables: Mapping[str, DataFrame] | None = None,
) -> list[str]:
    """Merge customer changes, rotate unsafe salts, erase deleted customers, and verify the result.

    Each step tracks its own progress, so the job is idempotent and an interrupted run is
    completed by the next one.

    Args:
        feed: All customer changes since the raw customers were extracted.
        other_raw_tables: Raw data for any other published tables hashed with the customer salts.

    Returns:
        Superseded files from earlier runs that still contain an old hash or an erased ID.
    """
    deployment.require_apart_from(raw_path)
    with Scratch(deployment.spark) as scratch:
        customers = scratch.hold(
            current_customers(read_shop(deployment.spark, raw_path).customers, feed)
        )
        deleted_ids = scratch.hold(get_deleted_customers(feed))
        merge_customers(deployment, feed)
        rotation = rotate_salts(
            deployment, {**(other_raw_tables or {}), CUSTOMER_CHANGES.table: customers}
        )
        erasure = erase(deployment, deleted_ids)
        _verify_maintenance(deployment, customers, deleted_ids)
    return sorted({*rotation.files_to_purge, *erasure.files_to_purge})


def _verify_maintenance(
    deployment: Deployment, customers: DataFrame, deleted_ids: DataFrame
) -> None:
    snapshot = deployment.curated.current()
    salts = deployment.salts().read()
    key = CUSTOMER_CHANGES.key
    published_df = snapshot.read(CUSTOMER_CHANGES.table)
    expected_df = curate(customers, SHOP_POLICIES["customers"], salts)
    checks = {
        "published customers do not match their latest values and salts": published_df.exceptAll(
            expected_df
        ),
        "current customers are not published": customers.join(
            published_df, key, "left_anti"
        ),
        "erased customers still have salts": salts.join(deleted_ids, key, "left_semi"),
    }
    id_columns = {
        table: policy.shown_as(policy.entity)
        for table, policy in get_hashed_tables(snapshot, key).items()
    }
    for table, column in (id_columns | {CUSTOMER_CHANGES.ledger: key}).items():
        if column:
            checks[f"erased customers remain in {table}"] = (
                snapshot.read(table).select(column).intersect(deleted_ids)
            )
    require_no_violations(checks)
