"""Queries that mask raw tables and look up records in the masked views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.model.policy import Policy
from saltveil.model.shop import CUSTOMERS, ORDERS, SALT_KEYS, SUPPORT_TICKETS
from saltveil.operators.identity import link_accounts, resolve_customers
from saltveil.operators.masking import (
    select_allowed_columns,
    curate,
    mask_shop,
    pseudonymize,
    text_to_length,
)
from saltveil.queries.inputs import read_masked_shop
from saltveil.sources.extracts import read_extract, read_shop

DETAILED_TICKETS = Policy(
    keep=["ticket_id", "customer_id", "opened_at", "channel"],
    hash=["email", "phone", "login_id"],
    length=["subject", "body"],
    entity="customer_id",
)
ORDER_HISTORY = Policy(
    keep=["order_id", "order_date", "status"],
    hash=["customer_id"],
    entity="customer_id",
)


def curated_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers that have a salt, with email hashed and name and phone dropped."""
    return read_masked_shop(spark, folder).customers


def curated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with notes replaced by their length."""
    return mask_shop(read_shop(spark, folder)).orders


def curated_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allowlisted columns of the order lines."""
    return mask_shop(read_shop(spark, folder)).order_items


def curated_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allowlisted columns of the products. Product names are not PII."""
    return mask_shop(read_shop(spark, folder)).products


def curate_by_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Mask support tickets with a policy that keeps, hashes or drops each column, or replaces it with its length."""
    tickets = read_extract(spark, folder, SUPPORT_TICKETS)
    return curate(
        tickets, DETAILED_TICKETS, read_extract(spark, folder, SALT_KEYS), "tickets"
    )


def mask_salted_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Replace email and phone with salted hashes usable as join keys, for customers that have a salt."""
    contacts = select_allowed_columns(
        read_extract(spark, folder, CUSTOMERS), ["customer_id", "email", "phone"]
    )
    return pseudonymize(
        contacts,
        ["email", "phone"],
        read_extract(spark, folder, SALT_KEYS),
        "customer_id",
    )


def mask_text_length(spark: SparkSession, folder: str) -> DataFrame:
    """Replace free text with its length in every ticket, including guest tickets."""
    tickets = select_allowed_columns(
        read_extract(spark, folder, SUPPORT_TICKETS), ["ticket_id", "subject", "body"]
    )
    return text_to_length(tickets, ["subject", "body"])


def mask_entity_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return order history with the customer id itself replaced by a salted hash."""
    history = curate(
        read_extract(spark, folder, ORDERS),
        ORDER_HISTORY,
        read_extract(spark, folder, SALT_KEYS),
    )
    return history.select("order_id", "customer_id_hash", "order_date", "status")


def resolve_entity_key(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each guest ticket to a customer and pseudonym when its email matches exactly one customer."""
    guest_tickets = read_extract(spark, folder, SUPPORT_TICKETS).filter(
        "customer_id IS NULL"
    )
    customers = read_extract(spark, folder, CUSTOMERS)
    salts = read_extract(spark, folder, SALT_KEYS)
    return resolve_customers(guest_tickets, "ticket_id", customers, salts)


def link_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that are connected by shared emails or phone numbers."""
    return link_accounts(read_extract(spark, folder, CUSTOMERS))


def filter_equals(spark: SparkSession, folder: str, customer_id: int = 1) -> DataFrame:
    """Look up one customer's pseudonym. The id filter is pushed down to both the customer and salt scans."""
    customers = read_masked_shop(spark, folder).customers
    return customers.filter(F.col("customer_id") == customer_id).select(
        "customer_id", "email_hash"
    )


def preview_rows(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """Preview the first ``rows`` masked customers by id, limiting how much data is exposed."""
    return read_masked_shop(spark, folder).customers.orderBy("customer_id").limit(rows)
