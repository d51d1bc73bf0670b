"""Support ticket analytics, joined and grouped by pseudonym only. Expects masked, deduplicated tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.plans.joins import join_lookup


def link_tickets(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Join tickets to curated customers on ``email_hash``. An address typed differently will not match."""
    tickets_with_email = tickets.select("ticket_id", "channel", "email_hash").filter(
        "email_hash IS NOT NULL"
    )
    matched = join_lookup(
        tickets_with_email, customers, "email_hash", spread_by=["ticket_id"]
    )
    return matched.select("ticket_id", "customer_id", "email_hash", "channel", "region")


def activity_by_pseudonym(tickets: DataFrame) -> DataFrame:
    """Return the ticket count, first and last ticket dates and total body length per ``email_hash``."""
    tickets_with_email = tickets.filter("email_hash IS NOT NULL")
    return tickets_with_email.groupBy("email_hash").agg(
        F.count("*").alias("tickets"),
        F.min("opened_at").cast("date").alias("first_day"),
        F.max("opened_at").cast("date").alias("last_day"),
        F.sum("body_len").alias("body_chars"),
    )
