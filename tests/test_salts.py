import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from saltveil import Deployment
from saltveil.errors import ConstraintViolationError, StorageError
from saltveil.jobs.erase import erase
from saltveil.jobs.merge import merge_customers
from saltveil.jobs.publish import publish
from saltveil.jobs.rotate import replace_unsafe_salts, rotate_salts
from saltveil.model.shop import CUSTOMER_FEED, SALT_KEYS
from saltveil.operators.salts import SALTS, SaltStore
from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.frames import literal_frame
from saltveil.sources.zone import MANIFEST
from tests.datasets import make_df, sha256

# Synthetic salts: the first is valid, the second is malformed, and the last two are duplicates.
MIXED_SALTS = [(1, "a" * 32), (2, "B" * 32), (3, "c" * 32), (99, "c" * 32)]


def ids(spark, count):
    return spark.range(count).select(F.col("id").alias("customer_id"))


def hashes(deployment):
    return dict(
        deployment.curated.read("customers")
        .select("customer_id", "email_hash")
        .collect()
    )


def read_column_across_versions(folder, column="customer_id"):
    """Return a column's distinct values from every Parquet file under the folder, across all versions."""
    files = Path(str(folder)).rglob("*.parquet")
    return {
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    }


def reopen_deployment(deployment):
    return Deployment(
        deployment.spark, str(deployment.private), str(deployment.curated.root)
    )


def test_salts_are_well_formed_and_unique_across_stores(spark, tmp_path):
    stores = [SaltStore(spark, str(tmp_path / name)) for name in ("one", "two")]
    assert [store.backfill(ids(spark, 500)) for store in stores] == [500, 500]
    salts = [salt for store in stores for _, salt in store.read().collect()]
    assert len(set(salts)) == 1000
    assert all(re.fullmatch("[0-9a-f]{32}", salt) for salt in salts)


def test_backfill_inserts_only_missing_salts(spark, deployment):
    store = deployment.salts()
    store.adopt(make_df(spark, SALT_KEYS, MIXED_SALTS))
    entities_df = literal_frame(
        spark, [(1,), (7,), (7,), (None,)], "customer_id bigint"
    )
    assert store.backfill(entities_df) == 1
    initial_salts = dict(store.read().collect())
    version = store.zone.current().version
    assert initial_salts == {**dict(MIXED_SALTS), 7: initial_salts[7]}

    assert store.backfill(entities_df) == 0
    assert store.adopt(make_df(spark, SALT_KEYS, [(7, "other")])) == 0
    assert (dict(store.read().collect()), store.zone.current().version) == (
        initial_salts,
        version,
    )


def test_concurrent_feeds_get_same_salt_per_entity(spark, deployment):
    def fetch_salts():
        return dict(
            reopen_deployment(deployment).salts().salts_for(ids(spark, 20)).collect()
        )

    salts_per_feed = run_concurrently(spark, fetch_salts, fetch_salts, fetch_salts)
    assert salts_per_feed == [dict(deployment.salts().read().collect())] * 3
    deployment.salts().verify()


def test_multiple_salts_per_entity_raise_constraint_violation(spark, deployment):
    store = deployment.salts()
    duplicate_keys_df = make_df(spark, SALT_KEYS, [(1, "first"), (1, "second")])
    with pytest.raises(ConstraintViolationError):
        store.adopt(duplicate_keys_df)
    store.zone.store(SALTS, duplicate_keys_df)
    with pytest.raises(ConstraintViolationError) as exc_info:
        store.backfill(ids(spark, 3))
    assert "first" not in str(exc_info.value)


def test_only_missing_store_is_treated_as_empty(spark, tmp_path, deployment):
    make_df(spark, SALT_KEYS, MIXED_SALTS).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(StorageError):
        SaltStore(spark, str(tmp_path / "plain")).backfill(ids(spark, 3))

    store = deployment.salts()
    store.backfill(ids(spark, 3))
    # Write an intentionally truncated manifest.
    store.zone.version_folder(2).claim(MANIFEST, '{"tables": ')
    with pytest.raises(ValueError):
        store.backfill(ids(spark, 3))
