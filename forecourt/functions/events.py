"""Shared interaction and transaction predicates that keep definitions consistent across jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from forecourt import rules


def is_purchase() -> Column:
    """Match purchases, including those with a zero, negative (refund) or null amount."""
    return col("transaction_type") == rules.PURCHASE


def is_revenue() -> Column:
    """Match purchases with a positive amount, which count as revenue."""
    return is_purchase() & (col("amount") > 0)


def revenue() -> Column:
    """Return the transaction amount if it counts as revenue, else null."""
    return when(is_revenue(), col("amount"))


def is_service() -> Column:
    """Match workshop service transactions."""
    return col("transaction_type") == rules.SERVICE


def is_test_drive() -> Column:
    """Match test drive transactions."""
    return col("transaction_type") == rules.TEST_DRIVE


def is_campaign_contact() -> Column:
    """Match interactions with a non-null ``campaign_id``, whether or not that campaign exists."""
    return col("campaign_id").isNotNull()


def is_interested() -> Column:
    """Match interactions with a positive customer response."""
    return col("outcome") == rules.INTERESTED


def in_campaign_period() -> Column:
    """Match interactions in the campaign period. A midnight end excludes the rest of that day."""
    return col("interaction_date").between(col("start_date"), col("end_date"))
