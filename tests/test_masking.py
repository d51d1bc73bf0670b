import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from saltveil import Policy, curate
from saltveil.errors import PolicyError, SchemaDriftError
from saltveil.model.shop import SALT_KEYS
from saltveil.operators.masking import select_allowed_columns
from saltveil.plans.frames import literal_frame
from saltveil.queries import masking
from tests.datasets import sha256
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_data_folder,
    settings,
)


@pytest.mark.parametrize(
    "unsafe",
    [
        {},
        {"keep": ["*"]},
        {"keep": ["ship_to.*"]},
        {"keep": "region"},
        {"keep": ["id", "salt"]},
        {"keep": ["id", "SALT"]},
        {"hash": ["email"]},
        {"keep": ["email"], "hash": ["email"], "entity": "id"},
        {"keep": ["Notes"], "length": ["notes"]},
        {"keep": ["email_hash"], "hash": ["email"], "entity": "id"},
        {"keep": ["id"], "required": ["email"]},
        {"keep": ["id"], "hashed": ["email"]},
    ],
)
def test_unsafe_policies_are_rejected(unsafe):
    with pytest.raises(PolicyError):
        Policy.from_dict(unsafe)


def test_values_are_hashed_without_normalization(spark):
    # Email addresses and salts are synthetic.
    rows_with_salt = [
        (1, " Zoë@x.test", 7),
        (2, " Zoë@x.test", -7),
        (1, "", None),
        (1, None, 0),
    ]
    rows_without_salt = [(3, "new@x.test", 1), (None, "guest@x.test", 1)]
    df = literal_frame(
        spark,
        rows_with_salt + rows_without_salt,
        "id bigint, email string, login bigint",
    )
    salts_df = literal_frame(spark, [(1, "s1"), (2, "s2")], "id bigint, salt string")
    assert_rows_equal(
        curate(df, Policy(keep=["id"], hash=["email", "login"], entity="id"), salts_df),
        [
            (1, sha256(" Zoë@x.tests1"), sha256("7s1")),
            (2, sha256(" Zoë@x.tests2"), sha256("-7s2")),
            (1, sha256("s1"), None),
            (1, None, sha256("0s1")),
        ],
    )


def test_lengths_count_code_points(spark):
    texts = ["", " ", "é", "\U0001f600", "a\nb ", "x" * 70_000, None]
    df = literal_frame(spark, [(text,) for text in texts], "notes string")
    assert_rows_equal(
        curate(df, Policy(length=["notes"])),
        [(None if text is None else len(text),) for text in texts],
    )


def test_dotted_name_resolves_to_top_level_column_not_nested_field(spark):
    df = spark.sql("SELECT named_struct('street', 'hidden') AS ship_to, 1 AS `a.b`")
    assert_rows_equal(select_allowed_columns(df, ["a.b"]), [(1,)])
    with pytest.raises(SchemaDriftError):
        select_allowed_columns(df, ["ship_to.street"])


@pytest.mark.parametrize("session_settings", [{}, NO_BROADCAST_CONF])
@pytest.mark.parametrize(
    ("query", "hidden"),
    [
        (masking.curated_customers, ["name", "email", "phone", "salt"]),
        (masking.curated_orders, ["notes", "_metadata"]),
        (
            masking.curate_by_policy,
            ["email", "body", "session_token", "ship_to.city", "salt"],
        ),
        (masking.mask_entity_key, ["customer_id", "notes", "salt"]),
    ],
)
def test_dropped_columns_cannot_be_resolved(spark, query, hidden, session_settings):
    with settings(spark, session_settings):
        masked_df = query(spark, get_data_folder("sf0.01"))
    for column in hidden:
        for transformation in (masked_df.select, masked_df.orderBy, masked_df.where):
            with pytest.raises(AnalysisException):
                transformation(F.col(column).isNotNull())
