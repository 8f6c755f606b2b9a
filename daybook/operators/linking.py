"""Record linkage for accounts that belong to the same person or household under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from daybook.functions.customers import ascii_lower
from daybook.operators.components import connected_components
from daybook.operators.keyed import with_group_aggregates


def link_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected by shared email addresses or phone numbers.

    ``group_id`` is the minimum id in the group. Each account links only to the minimum id with the
    same contact, so a placeholder number shared by millions adds just one edge per account.
    """
    contacts = customers.select(
        col("customer_id").alias("node"),
        posexplode(array(ascii_lower(col("email")), "phone")).alias("kind", "contact"),
    ).filter(col("contact") != "")
    edges = with_group_aggregates(
        contacts, ["contact", "kind"], parent=F.min("node")
    ).filter("node != parent")
    non_roots = connected_components(edges).toDF("customer_id", "group_id")
    roots = (
        non_roots.select("group_id")
        .distinct()
        .withColumn("customer_id", col("group_id"))
    )
    members = with_group_aggregates(
        non_roots.unionByName(roots), ["group_id"], group_size=count("*")
    )
    return (
        customers.select("customer_id")
        .join(members, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
        .fillna({"group_size": 1})
    )
