"""Detect raw PII in columns whose names do not indicate sensitive data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.functions.columns import any_of, top_level
from saltveil.functions.hashing import match_key
from saltveil.functions.text import ascii_lower, normalize_text, extract_nested_strings
from saltveil.model.shop import CONTACT_COLUMNS
from saltveil.plans.frames import with_labels, literal_frame, union_all
from saltveil.plans.joins import join_lookup, prune_to_batch_keys


def extract_text_cells(df: DataFrame, columns: Sequence[str], *keys: str) -> DataFrame:
    """Unpivot the non-null strings in ``columns``, including nested ones.

    Each output row has ``keys``, ``column_name`` and the string's match key as ``value``.
    """
    string_arrays = [
        extract_nested_strings(top_level(column), df.schema[column].dataType).alias(
            column
        )
        for column in columns
    ]
    unpivoted = df.select(*keys, *string_arrays).unpivot(
        list(keys), None, "column_name", "value"
    )
    cells = unpivoted.withColumn("value", F.explode("value")).filter(
        "value IS NOT NULL"
    )
    return cells.withColumn("value", match_key(F.col("value")))


def extract_sensitive_values(*sources: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Return the distinct match keys of the non-empty strings in the given raw (table, columns) sources."""
    cells = union_all(extract_text_cells(df, columns) for df, columns in sources)
    return cells.filter("value <> ''").select("value").distinct()


def count_leaked_cells(
    tables: Sequence[tuple[str, DataFrame, Sequence[str]]], sensitive_values: DataFrame
) -> DataFrame:
    """Count the cells that match a sensitive value for each (table name, DataFrame, columns) in ``tables``.

    Returns one row per column, with counts of non-null ``cells``, ``leaked_cells`` and distinct
    ``leaked_values``. Cells are pre-aggregated by value, so a frequent value joins as one row per column.
    """
    column_key = ["table_name", "column_name"]
    cells = union_all(
        with_labels(extract_text_cells(df, columns), table_name=name)
        for name, df, columns in tables
    )
    value_counts = cells.groupBy(*column_key, "value").count()
    matched = value_counts.join(
        sensitive_values.withColumn("leaked", F.lit(True)), "value", "left"
    ).drop("value")

    zero_rows = [
        (name, column, 0, False) for name, _, columns in tables for column in columns
    ]
    schema = "table_name string, column_name string, count bigint, leaked boolean"
    padded = matched.unionByName(
        literal_frame(sensitive_values.sparkSession, zero_rows, schema)
    )
    return padded.groupBy(*column_key).agg(
        F.sum("count").alias("cells"),
        F.sum(F.when(F.col("leaked"), F.col("count")).otherwise(0)).alias(
            "leaked_cells"
        ),
        F.count_if("leaked").alias("leaked_values"),
    )


def build_contact_index(customers: DataFrame) -> DataFrame:
    """Build a lookup of each name, email and phone ``value``, with its ``value_kind`` and ``matching_customers``."""
    cells = (
        extract_text_cells(customers, CONTACT_COLUMNS)
        .filter("value <> ''")
        .withColumnRenamed("column_name", "value_kind")
    )
    return cells.groupBy("value", "value_kind").agg(
        F.count("*").alias("matching_customers")
    )


def build_leak_alerts(
    df: DataFrame, key: str, monitored_columns: Sequence[str], contact_index: DataFrame
) -> DataFrame:
    """Return one alert per key, monitored column and value kind matched in the ``build_contact_index`` output."""
    cells = extract_text_cells(df, monitored_columns, key)
    matched = join_lookup(
        cells, prune_to_batch_keys(contact_index, cells, ["value"]), "value"
    )
    return matched.select(
        key, "column_name", "value_kind", "matching_customers"
    ).distinct()


def find_contacts_in_text(
    df: DataFrame, key: str, text_column: str, customers: DataFrame
) -> DataFrame:
    """Find rows whose free text contains the associated customer's name, email or phone as a substring."""
    texts = df.select(key, "customer_id", top_level(text_column).alias("text")).filter(
        "text <> ''"
    )
    contacts = customers.select(
        "customer_id", *[normalize_text(F.col(c)).alias(c) for c in CONTACT_COLUMNS]
    )
    joined = join_lookup(texts, contacts, "customer_id", spread_by=[key])
    # Wrapping in explode stops the optimizer from inlining the lowercase expression into every check below.
    lowercased = joined.withColumn(
        "text", F.explode(F.array(ascii_lower(F.col("text"))))
    )
    match_flags = {
        f"has_{c}": F.coalesce(F.col("text").contains(F.col(c)), F.lit(False))
        for c in CONTACT_COLUMNS
    }
    flagged = lowercased.withColumns(match_flags).filter(
        any_of(map(F.col, match_flags))
    )
    return flagged.select(key, "customer_id", *match_flags).alias("finds")
