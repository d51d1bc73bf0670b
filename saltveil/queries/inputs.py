"""Input and setup helpers shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.jobs.deployment import Deployment
from saltveil.model.shop import SALT_KEYS, SUPPORT_TICKETS, TICKET_POLICY, Shop
from saltveil.operators.masking import curate, mask_shop
from saltveil.plans.joins import with_key_exists_flag
from saltveil.plans.scratch import Scratch
from saltveil.sources.extracts import read_extract, read_shop
from saltveil.sources.zone import Zone


def read_masked_shop(spark: SparkSession, folder: str) -> Shop:
    """Read the shop tables and mask them with the existing salts, without writing the result."""
    return mask_shop(read_shop(spark, folder), read_extract(spark, folder, SALT_KEYS))


def read_masked_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return masked, deduplicated tickets for customers that have a salt."""
    tickets = read_extract(spark, folder, SUPPORT_TICKETS)
    return curate(
        tickets, TICKET_POLICY, read_extract(spark, folder, SALT_KEYS), "tickets"
    ).distinct()


def create_temp_zone(spark: SparkSession) -> Zone:
    return Zone(spark, Scratch(spark).path("zone"))


def create_salted_deployment(spark: SparkSession, folder: str) -> Deployment:
    """Create a temporary deployment whose salt store is seeded with the existing salts."""
    deployment = Deployment.throwaway(spark)
    deployment.salts().adopt(read_extract(spark, folder, SALT_KEYS))
    return deployment


def with_fresh_hash(
    df: DataFrame,
    folder: str,
    skew_from: DataFrame | None = None,
    column: str = "email_hash",
) -> DataFrame:
    """Move the hash in ``column`` to ``fresh_hash`` for rows whose salt was generated in this run.

    Only hashes computed with an existing salt are comparable across runs.
    """
    existing_salts = read_extract(df.sparkSession, folder, SALT_KEYS)
    flagged = with_key_exists_flag(
        df, existing_salts, "customer_id", "had_salt", skew_from=skew_from
    )
    had_salt = F.col("had_salt")
    digest = F.col(column)
    result = flagged.withColumns(
        {column: F.when(had_salt, digest), "fresh_hash": F.when(~had_salt, digest)}
    )
    insert_index = df.columns.index(column) + 1
    return result.select(
        *df.columns[:insert_index], "fresh_hash", *df.columns[insert_index:]
    )
