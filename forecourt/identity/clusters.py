"""Cluster customer ids that are transitively linked by shared emails and phones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, explode, lit, min_by

from forecourt.functions.columns import nulls_last_key
from forecourt.functions.contacts import normalize_phone, normalized_email_or_null
from forecourt.operators.components import connected_components
from forecourt.operators.skew import lookup_join
from forecourt.rules import MAX_CONTACT_HOLDERS
from forecourt.sources.scratch import materialize


def build_contact_edges(
    customers: DataFrame, max_holders: int = MAX_CONTACT_HOLDERS
) -> DataFrame:
    """Build edges ``(a, b)`` between ids that share an email or a valid phone.

    Each id is linked only to the smallest id with the same contact value, which yields the same
    connected components as linking all pairs. A value shared by more than ``max_holders`` ids is
    treated as a placeholder, such as an all-zero phone, and ignored.
    """
    contacts = array(
        concat(lit("email "), normalized_email_or_null("email")),
        concat(lit("phone "), normalize_phone("phone")),
    )
    customer_contacts = materialize(
        customers.select("customer_id", explode(contacts).alias("contact"))
        .dropna()
        .distinct()
    )
    shared_contacts = (
        customer_contacts.groupBy("contact")
        .agg(count("*").alias("holders"), F.min("customer_id").alias("a"))
        .filter(col("holders").between(2, max_holders))
    )
    edges = lookup_join(customer_contacts, materialize(shared_contacts), "contact")
    return edges.select("a", col("customer_id").alias("b"))


def identity_clusters(
    customers: DataFrame, max_holders: int = MAX_CONTACT_HOLDERS
) -> DataFrame:
    """Return each id with its cluster's size and ``master_id``, the earliest registered member."""
    components = connected_components(build_contact_edges(customers, max_holders))
    members = materialize(
        customers.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("created_at").alias("created_at"))
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
    )
    linked = members.filter(col("component").isNotNull())
    clusters = linked.groupBy("component").agg(
        min_by("customer_id", nulls_last_key("created_at", "customer_id")).alias(
            "master_id"
        ),
        count("*").alias("cluster_size"),
    )
    clustered = lookup_join(linked, clusters, "component").drop(
        "component", "created_at"
    )
    singletons = members.filter(col("component").isNull())
    return clustered.union(singletons.select("customer_id", "customer_id", lit(1)))
