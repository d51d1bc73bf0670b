"""Audit and profiling queries that scan table data."""

from pyspark.sql import DataFrame, SparkSession

from saltveil.audits.leaks import (
    find_contacts_in_text,
    count_leaked_cells,
    extract_sensitive_values,
)
from saltveil.audits.privacy import summarize_unmatched_orders, reidentification_risk
from saltveil.audits.profile import (
    column_cardinality,
    describe_columns,
    profile_foreign_key,
)
from saltveil.audits.pseudonyms import (
    find_hash_mismatches,
    find_malformed_hashes,
    audit_salts,
    find_unsalted_hashes,
)
from saltveil.model.policy import SALT
from saltveil.model.shop import (
    CONTACT_COLUMNS,
    CUSTOMERS,
    SALT_KEYS,
    SHOP_TABLES,
    SUPPORT_TICKETS,
    MONITORED_TICKET_COLUMNS,
)
from saltveil.plans.frames import with_labels, union_all
from saltveil.plans.scratch import Scratch
from saltveil.queries.inputs import read_masked_shop, read_masked_tickets
from saltveil.sources.extracts import (
    extract_path,
    read_evolving,
    read_extract,
    read_shop,
)


def audit_hash_format(spark: SparkSession, folder: str) -> DataFrame:
    """Find tickets whose help desk pseudonym is not a well-formed hash."""
    return find_malformed_hashes(
        read_extract(spark, folder, SUPPORT_TICKETS), "ticket_id", "requester_hash"
    )


def audit_hash_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose email hash differs between the masked customers and tickets tables."""
    customers = read_masked_shop(spark, folder).customers
    tickets = Scratch(spark).hold(read_masked_tickets(spark, folder))
    mismatches = find_hash_mismatches(customers, tickets, "customer_id", "email_hash")
    return mismatches.withColumnsRenamed(
        {"rows": "tickets", "mismatched_rows": "mismatched_tickets"}
    )


def audit_unsalted_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Find tickets whose help desk pseudonym is an unsalted hash of a customer's email."""
    tickets = read_extract(spark, folder, SUPPORT_TICKETS)
    customers = read_extract(spark, folder, CUSTOMERS)
    return find_unsalted_hashes(tickets, "ticket_id", "requester_hash", customers)


def audit_salt_store(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing, orphaned, malformed and shared salts."""
    return audit_salts(
        read_extract(spark, folder, SALT_KEYS),
        read_extract(spark, folder, CUSTOMERS),
        "customer_id",
    )


def audit_raw_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cells that equal a sensitive value in each text column that a policy leaves unmasked."""
    shop = read_shop(spark, folder)
    sensitive_values = extract_sensitive_values(
        (shop.customers, CONTACT_COLUMNS),
        (shop.orders, ["notes"]),
        (read_extract(spark, folder, SALT_KEYS), [SALT]),
    )
    unmasked_cols = {
        "customers": ["region"],
        "orders": ["status"],
        "products": ["name", "category"],
    }
    targets = [
        (SHOP_TABLES[name].extract_name, shop.table(name), columns)
        for name, columns in unmasked_cols.items()
    ]
    targets.append(
        (
            SUPPORT_TICKETS.name,
            read_extract(spark, folder, SUPPORT_TICKETS),
            MONITORED_TICKET_COLUMNS,
        )
    )
    return count_leaked_cells(targets, sensitive_values)


def audit_free_text(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose notes contain the customer's own name, email or phone."""
    shop = read_shop(spark, folder)
    return find_contacts_in_text(shop.orders, "order_id", "notes", shop.customers)


def audit_reidentification(spark: SparkSession, folder: str) -> DataFrame:
    """Count the curated customers that can be re-identified by region and signup date."""
    return reidentification_risk(read_masked_shop(spark, folder).customers)


def reconcile_raw_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize by month the orders and revenue dropped from reports that join to curated customers."""
    return summarize_unmatched_orders(
        read_shop(spark, folder), read_masked_shop(spark, folder).customers
    )


def describe_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """List the stored columns of the shop tables with their types, keys, parent tables and null counts."""
    column_profiles = union_all(
        with_labels(
            describe_columns(read_evolving(spark, extract_path(folder, spec)), spec),
            table_name=name,
        )
        for name, spec in SHOP_TABLES.items()
    )
    extract_names = {name: spec.extract_name for name, spec in SHOP_TABLES.items()}
    return column_profiles.replace(extract_names, subset=["table_name", "parent_table"])


def describe_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Report unmatched rows and join fan-out for each foreign key in the shop tables."""
    shop = read_shop(spark, folder)
    return union_all(
        with_labels(
            profile_foreign_key(shop.table(child.name), shop.table(parent), column),
            child_table=child.extract_name,
            parent_table=SHOP_TABLES[parent].extract_name,
        )
        for child in SHOP_TABLES.values()
        for column, parent in child.parents.items()
    )


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of each scalar column in the customers and tickets tables."""
    return union_all(
        with_labels(
            column_cardinality(read_extract(spark, folder, spec)),
            table_name=spec.extract_name,
        )
        for spec in (CUSTOMERS, SUPPORT_TICKETS)
    )
