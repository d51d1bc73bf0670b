"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string, ignoring surrounding spaces. Returns null for invalid input.

    A plain cast would accept a year and month alone or trailing text, and its error message
    would expose the value.
    """
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def order_month() -> Column:
    return month_start("order_date").alias("order_month")
