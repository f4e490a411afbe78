"""Identity resolution: group customer ids that share an email address, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.privacy import hash_email
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_lookup
from tillroll.session import checkpoint


def link_customers(feeds: DataFrame) -> DataFrame:
    """Return each customer id with its group's minimum id and size. Placeholder emails without ``@`` are ignored.

    Emails are hashed before they are shuffled or stored. Ids that share an email are linked to the minimum id
    rather than pairwise, so the edge count stays linear even for a widely shared email.
    """
    email_hash = F.when(
        F.col("email").contains("@"), F.unhex(hash_email("email"))
    ).alias("address")
    customer_emails = checkpoint(
        feeds.filter("customer_id IS NOT NULL")
        .select("customer_id", email_hash)
        .distinct()
    )
    shared_emails = (
        customer_emails.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(F.min("customer_id").alias("first_id"), F.count("*").alias("ids"))
        .filter("ids > 1")
    )
    components = connected_components(
        join_lookup(customer_emails, shared_emails, ["address"], "inner"),
        "customer_id",
        "first_id",
    )
    components = components.selectExpr("node AS customer_id", "root AS group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )

    customers = (
        customer_emails.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
    )
    customer_groups = customers.withColumn(
        "group_id", F.coalesce("group_id", "customer_id")
    )
    return join_lookup(customer_groups, group_sizes, ["group_id"]).fillna(
        1, "group_size"
    )
