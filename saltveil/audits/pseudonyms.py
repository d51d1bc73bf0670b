"""Audits of hash format, salting and consistency, and of salt store integrity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltveil.functions.columns import first_matching_label, top_level
from saltveil.functions.hashing import HASH_DIGITS, is_hex, salted_hash, sha256
from saltveil.functions.text import ascii_lower
from saltveil.model.policy import SALT, OutputColumn
from saltveil.operators.salts import validate_salts
from saltveil.plans.joins import join_lookup


def invalid_hash_reason(value: Column) -> Column:
    """Return why a hash is invalid (``missing``, ``length`` or ``characters``), or null if it is valid."""
    return first_matching_label(
        {
            "missing": value.isNull(),
            "length": F.length(value) != HASH_DIGITS,
            "characters": ~is_hex(value, HASH_DIGITS),
        }
    )


def find_malformed_hashes(df: DataFrame, key: str, hash_column: str) -> DataFrame:
    """Return the keys whose required hash is not 64 lowercase hex digits, with the ``reason``."""
    return (
        df.select(key, invalid_hash_reason(top_level(hash_column)).alias("reason"))
        .filter("reason IS NOT NULL")
        .distinct()
    )


def find_hash_mismatches(
    entities: DataFrame, masked_df: DataFrame, entity_key: str, hash_column: str
) -> DataFrame:
    """Find entities whose hash in ``masked_df`` differs from their hash in ``entities``.

    Returns counts of their ``rows``, ``mismatched_rows`` and distinct mismatched hashes (``other_hashes``).
    A null hash counts as a mismatch. A join on the hash would drop the mismatched rows.
    """
    hash_counts = masked_df.groupBy(entity_key, hash_column).agg(
        F.count("*").alias("rows")
    )
    expected = entities.select(entity_key, F.col(hash_column).alias("expected"))
    joined = join_lookup(hash_counts, expected, entity_key, spread_by=[hash_column])
    is_mismatch = F.col(hash_column).isNull() | ~F.col(hash_column).eqNullSafe(
        F.col("expected")
    )
    summary = joined.groupBy(entity_key).agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(is_mismatch, F.col("rows"))).alias("mismatched_rows"),
        F.count(F.when(is_mismatch, F.col(hash_column))).alias("other_hashes"),
    )
    return summary.filter("mismatched_rows > 0")


def build_hash_lookup(
    raw_df: DataFrame, output: OutputColumn, salts: DataFrame
) -> DataFrame:
    """Return each distinct ``id`` and ``value`` pair of a raw column with its salted ``hash``.

    The first column of ``salts`` must hold the ids. Its other columns are passed through.
    """
    values = raw_df.select(
        top_level(output.entity).alias("id"), top_level(output.column).alias("value")
    ).dropna()
    salts_by_id = salts.withColumnRenamed(salts.columns[0], "id")
    values_with_salts = join_lookup(values, salts_by_id, "id").distinct()
    return values_with_salts.withColumn(
        "hash", salted_hash(F.col("value"), F.col(SALT))
    )


def count_inconsistent_hashes(entity_hashes: DataFrame) -> DataFrame:
    """Count the hashes that would break cross-table joins, per ``table_name`` and ``column_name``.

    ``entity_hashes`` holds each column's distinct ``hash`` values with their ``id`` and ``shared`` label. A hash
    counts towards ``violations`` if it has no id, or if its id has a different hash under the same label.
    """
    consistency = entity_hashes.groupBy("shared", "id").agg(
        (F.min("hash") == F.max("hash")).alias("agreed")
    )
    joined = join_lookup(
        entity_hashes, consistency, ["shared", "id"], "left", spread_by=["hash"]
    )
    return joined.groupBy("table_name", "column_name").agg(
        F.expr("count_if(agreed IS NOT TRUE) AS violations")
    )


def find_unsalted_hashes(
    df: DataFrame, key: str, hash_column: str, customers: DataFrame
) -> DataFrame:
    """Find rows whose pseudonym is the unsalted SHA-256 of a customer's email, which allows a dictionary attack.

    Returns the number of ``matching_customers`` and whether the row's own customer is one of them.
    """
    email_hashes = customers.filter("email <> ''").select(
        "customer_id", sha256(F.col("email")).alias("digest")
    )
    customer_counts = email_hashes.groupBy("digest").agg(
        F.count("*").alias("matching_customers")
    )
    valid_length_rows = df.filter(F.length(top_level(hash_column)) == HASH_DIGITS)
    candidates = valid_length_rows.select(
        key, "customer_id", ascii_lower(top_level(hash_column)).alias("digest")
    )
    matches = join_lookup(candidates, customer_counts, "digest").distinct()
    owner_lookup = email_hashes.withColumn("own_customer", F.lit(True))
    flagged_matches = join_lookup(
        matches,
        owner_lookup,
        ["customer_id", "digest"],
        "left",
        spread_by=[key],
        skew_from=candidates,
    )
    return (
        flagged_matches.select(key, "matching_customers", "own_customer")
        .fillna(False, "own_customer")
        .alias("exposed")
    )


def audit_salts(salts: DataFrame, entities: DataFrame, entity_key: str) -> DataFrame:
    """Report missing, orphaned, malformed and shared salts, with one row per entity and ``finding``."""
    entity_ids = entities.select(entity_key, F.lit(True).alias("listed"))
    joined = validate_salts(salts, entity_key).join(entity_ids, entity_key, "full")
    flags = joined.selectExpr(
        entity_key,
        "shared IS NULL AS missing",
        "listed IS NULL AS orphaned",
        "malformed",
        "shared",
    )
    return (
        flags.unpivot(entity_key, None, "finding", "found")
        .filter("found")
        .select(entity_key, "finding")
    )
