"""Analytics across tables whose only shared join key is a pseudonym."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.functions.money import total


def activity_by_pseudonym(
    customers: DataFrame, invoices: DataFrame, referrals: DataFrame
) -> DataFrame:
    """Return each customer's invoice count, amount billed, and number of referrals made and received.

    All measures are computed in one aggregation, so even a high-volume pseudonym contributes one row to the join.
    """
    invoice_facts = invoices.selectExpr(
        "buyer AS person", "'invoices' AS role", "amount"
    )
    unpivot_expr = "stack(2, referrer, 'referrals_made', referred, 'referrals_received') AS (person, role)"
    referral_facts = referrals.selectExpr(unpivot_expr)
    roles = ["invoices", "referrals_made", "referrals_received"]
    invoice_count, *referral_counts = (
        F.count_if(F.col("role") == role).alias(role) for role in roles
    )
    facts = invoice_facts.unionByName(referral_facts, allowMissingColumns=True)
    totals = facts.groupBy("person").agg(
        invoice_count, total("amount").alias("billed"), *referral_counts
    )
    return (
        customers.join(totals, "person", "left")
        .fillna(0, roles)
        .select(*customers.columns, *totals.columns[1:])
    )
