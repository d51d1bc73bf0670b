"""Validate and cast incoming order records from the storefront."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltveil.functions.columns import any_null, first_matching_label
from saltveil.functions.dates import parse_iso_date
from saltveil.model.shop import ORDERS, STATUSES
from saltveil.operators.constraints import cast_declared_columns
from saltveil.plans.joins import with_key_exists_flag, prune_to_batch_keys

MISSING_VALUE = "missing_value"
BAD_DATE = "bad_date"
BAD_STATUS = "bad_status"
UNKNOWN_CUSTOMER = "unknown_customer"

_VALIDATION_RULES = {
    MISSING_VALUE: lambda: any_null(ORDERS.required),
    BAD_DATE: lambda: F.col("order_date").isNotNull()
    & parse_iso_date(F.col("order_date")).isNull(),
    BAD_STATUS: lambda: F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES),
    UNKNOWN_CUSTOMER: lambda: ~F.col("known_customer"),
}


def has_validation_error(error_code: str) -> Column:
    """Return whether a raw record has the given error. ``UNKNOWN_CUSTOMER`` requires ``with_known_customer``."""
    return _VALIDATION_RULES[error_code]()


def first_validation_error(*error_codes: str) -> Column:
    """Return the first of ``error_codes`` that applies to a record, or null if none does."""
    return first_matching_label(
        {error_code: has_validation_error(error_code) for error_code in error_codes}
    )


def with_known_customer(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a ``known_customer`` flag indicating whether the record's ``customer_id`` exists in ``customers``."""
    candidates = prune_to_batch_keys(
        customers.select("customer_id"), records, ["customer_id"]
    )
    return with_key_exists_flag(records, candidates, "customer_id", "known_customer")


def as_orders(records: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Cast records to the orders schema by column name and append ``extra_columns``."""
    return records.select(
        *[
            expr.alias(column)
            for column, expr in cast_declared_columns(records, ORDERS).items()
        ],
        *extra_columns
    )


def parse_order_records(inbox: DataFrame) -> DataFrame:
    """Parse and deduplicate order records. ``date_error`` flags dates that are present but invalid."""
    orders = as_orders(
        inbox, "record_id", has_validation_error(BAD_DATE).alias("date_error")
    )
    return orders.select("record_id", *ORDERS.columns, "date_error").distinct()
