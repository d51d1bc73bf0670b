"""Test merges, salt rotation and erasure on a single zone. All email addresses and salts are synthetic."""

import pytest

from saltveil import Policy
from saltveil.jobs import erase, rotate
from saltveil.jobs.merge import current_customers, merge_customers
from saltveil.jobs.publish import publish
from saltveil.model.shop import CUSTOMER_FEED, SALT_KEYS
from saltveil.plans.frames import literal_frame
from tests.datasets import customer_change, make_df, sha256
from tests.support import assert_rows_equal

SALTS = [(1, "a" * 32), (2, "short"), (3, "d" * 32), (4, "d" * 32), (99, "")]
CHANGES = [
    customer_change(1, "update", 2, "moved@shop.test"),
    customer_change(2, "insert", 99, "new@shop.test"),
    customer_change(4, "delete", 3),
]
EXPECTED_EMAILS = {
    1: "ode@shop.test",
    2: "moved@shop.test",
    4: "rue@shop.test",
    99: "new@shop.test",
}


def assert_email_hashes_current(deployment):
    salts = dict(deployment.salts().read().collect())
    assert [key for key, salt in SALTS if salts.get(key) == salt] == [1]
    hashes_df = deployment.curated.read("customers").select("customer_id", "email_hash")
    assert_rows_equal(
        hashes_df,
        [(key, sha256(email + salts[key])) for key, email in EXPECTED_EMAILS.items()],
    )


def test_unsafe_salts_are_recomputed_when_store_version_changes(spark, deployment):
    store = deployment.salts()
    store.adopt(make_df(spark, SALT_KEYS, SALTS[:2]))
    unsafe_salts_df = store.read().filter("customer_id = 2")
    version = store.zone.current().version
    store.adopt(make_df(spark, SALT_KEYS, SALTS))
    assert_rows_equal(
        rotate.replace_unsafe_salts(store, unsafe_salts_df, version).read(
            rotate.REPLACED_SALTS
        ),
        SALTS[1:],
    )


def test_salt_rotation_preserves_duplicate_rows_and_null_hashes(spark, deployment):
    logins = [
        (1, "a@x.test"),
        (2, "b@x.test"),
        (2, "b@x.test"),
        (2, None),
        (3, ""),
        (None, "c@x.test"),
    ]
    raw_tables = {
        "logins": literal_frame(spark, logins, "customer_id long, email string")
    }
    deployment.salts().adopt(make_df(spark, SALT_KEYS, SALTS))
    publish(
        deployment,
        raw_tables,
        {"logins": Policy(keep=["customer_id"], hash=["email"], entity="customer_id")},
    )
    rotate.rotate_salts(deployment, raw_tables)
    salts = dict(deployment.salts().read().collect())
    expected = [
        (key, None if email is None else sha256(email + salts[key]))
        for key, email in logins
        if key
    ]
    assert_rows_equal(deployment.curated.read("logins"), expected)
