from pathlib import Path

import pyarrow.parquet as pq
import pytest

from saltveil import Deployment, Policy
from saltveil.audits.lineage import drafted_policies
from saltveil.errors import StorageError
from saltveil.jobs.analyst import run_statement
from saltveil.jobs.publish import audit_masked, publish, publish_shop
from saltveil.jobs.rollout import publish_database, run_rollout
from saltveil.jobs.validate import validate
from saltveil.model.catalog import CATALOG_COLUMNS, VIEW_COLUMNS
from saltveil.model.shop import CONTACT_COLUMNS
from saltveil.plans.frames import literal_frame
from saltveil.queries.publishing import publish_all_by_policy
from tests.datasets import sha256


def read_distinct_values(folder):
    tables = [pq.read_table(file) for file in Path(str(folder)).rglob("*.parquet")]
    return {
        value
        for table in tables
        for column in table.columns
        for value in column.to_pylist()
    }


@pytest.mark.parametrize(
    ("private", "curated"), [("a", "a"), ("a/salts", "a"), ("a", "b/../a/open")]
)
def test_deployment_rejects_overlapping_paths(spark, tmp_path, private, curated):
    with pytest.raises(StorageError):
        Deployment(spark, f"{tmp_path}/{private}", f"file:{tmp_path}/{curated}")


def test_publish_rejects_raw_data_inside_curated_zone(deployment):
    with pytest.raises(StorageError):
        publish_shop(deployment, str(deployment.curated.root / "raw"))


def test_audit_detects_malformed_hashes_and_forbidden_columns(spark):
    # The last three hashes are intentionally malformed.
    hash_values = ["a" * 64, None, "A" * 64, "a" * 63, "a" * 64 + "\n"]
    df = literal_frame(
        spark, [(value, "x") for value in hash_values], "email_hash string, salt string"
    )
    findings = audit_masked({"t": df}, {"t": Policy(hash=["email"], entity="id")})
    failures = {finding for finding in findings if finding.violations}
    assert failures == {
        ("t", "salt", "forbidden_column", 1),
        ("t", "email_hash", "malformed_hash", 3),
    }
