"""Link customer accounts by shared email address."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join


def link_accounts(customers: DataFrame) -> DataFrame:
    """Return each customer id with the minimum id and size of its connected component in the shared-email graph."""
    members = connected_components(build_email_edges(customers)).withColumnRenamed(
        "node", "customer_id"
    )
    component_stats = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_accounts = lookup_join(
        members, component_stats, "component", spread_by="customer_id"
    )
    accounts = customers.select("customer_id").distinct()
    return accounts.join(linked_accounts, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def build_email_edges(customers: DataFrame) -> DataFrame:
    """Link customers that share an email to the lowest id among them, producing n edges instead of n squared.

    Emails are compared after trimming spaces and lowercasing ASCII letters; empty emails are ignored.
    """
    normalized_email = F.translate(
        F.trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    emails = customers.filter(F.trim("email") != "").select(
        "customer_id", normalized_email.alias("address")
    )
    shared_emails = (
        emails.groupBy("address")
        .agg(
            F.min("customer_id").alias("first_user"),
            F.max("customer_id").alias("last_user"),
        )
        .filter(F.col("first_user") < F.col("last_user"))
        .drop("last_user")
    )
    return lookup_join(
        emails, shared_emails, "address", spread_by="customer_id"
    ).select("customer_id", "first_user")
