"""Identity resolution. Runs before masking, because per-customer salts prevent matching afterwards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.functions.hashing import match_key
from saltveil.functions.text import normalize_phone, normalize_text
from saltveil.model.shop import SHOP_POLICIES
from saltveil.operators.graph import connected_components
from saltveil.operators.masking import curate
from saltveil.plans.joins import join_lookup


def resolve_customers(
    df: DataFrame, key: str, customers: DataFrame, salts: DataFrame
) -> DataFrame:
    """Match rows that have an ``email`` but no customer id to customers.

    Returns ``key`` and the number of matches as ``candidates``. ``customer_id`` and ``email_hash`` are
    set only for a unique match. The hash comes from the customer's stored email rather than the input
    email, so it joins to the curated customers table.
    """
    email_key = match_key(normalize_text(F.col("email"))).alias("address")
    hashes = curate(customers, SHOP_POLICIES["customers"], salts).select(
        "customer_id", "email_hash"
    )
    customer_emails = (
        customers.select("customer_id", email_key)
        .dropna()
        .join(hashes, "customer_id", "left")
    )
    is_unique_match = F.count("*") == 1
    email_lookup = customer_emails.groupBy("address").agg(
        F.count("*").alias("candidates"),
        F.when(is_unique_match, F.min("customer_id")).alias("customer_id"),
        F.when(is_unique_match, F.min("email_hash")).alias("email_hash"),
    )
    input_emails = df.select(key, email_key)
    matched = join_lookup(
        input_emails.distinct(),
        email_lookup,
        "address",
        "left",
        spread_by=[key],
        skew_from=input_emails,
    )
    return (
        matched.select(key, "candidates", "customer_id", "email_hash")
        .fillna(0, "candidates")
        .alias("resolved")
    )


def link_accounts(customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected by shared emails or phone numbers.

    Returns each ``customer_id`` with ``group_id``, the lowest id in its group, and ``group_size``.
    Each account is linked only to the lowest id with the same value, which keeps the edge count linear:
    a phone number shared by a million accounts produces a million edges.
    """
    contacts = customers.select(
        "customer_id",
        match_key(normalize_text(F.col("email"))).alias("email"),
        match_key(normalize_phone(F.col("phone"))).alias("phone"),
    )
    identifiers = contacts.unpivot(
        "customer_id", ["email", "phone"], "kind", "value"
    ).dropna()
    identifier_stats = identifiers.groupBy("kind", "value").agg(
        F.min("customer_id").alias("first_id"), F.count("*").alias("uses")
    )
    edges = join_lookup(
        identifiers,
        identifier_stats.filter("uses > 1"),
        ["kind", "value"],
        spread_by=["customer_id"],
    )

    members = connected_components(edges.select("customer_id", "first_id")).toDF(
        "customer_id", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    linked_accounts = join_lookup(
        members, group_sizes, "group_id", spread_by=["customer_id"]
    )
    linked_accounts = linked_accounts.unionByName(
        group_sizes.withColumn("customer_id", F.col("group_id"))
    )
    all_accounts = customers.select("customer_id").join(
        linked_accounts, "customer_id", "left"
    )
    return all_accounts.selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
