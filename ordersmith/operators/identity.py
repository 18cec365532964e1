"""Customer identity clusters: connected components over shared email or phone.

Two clean customers are linked when they share a normalized email other than
the default, or a non-null normalized phone.  A contact shared by k customers
is turned into k-1 *star* edges to its smallest customer number, never into
k*(k-1)/2 pairs, so a placeholder address held by a third of all customers
costs one edge per customer.

Components are found by iterated minimum-label propagation with pointer
jumping (every node adopts the smallest label among itself, its neighbours
and its label's label, and passes it on to the node that its label names), which
needs a number of rounds logarithmic in the chain length rather than linear.  Each round is one pair of joins and one
aggregation, checkpointed to the shared folder so lineage stays short and a
lost executor recomputes at most one round.  Rounds continue until no label
changes: there is no cap, labels only decrease, so the loop ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions.text import UNKNOWN_EMAIL
from ordersmith.session import shared_dir


def contact_edges(customers: DataFrame) -> DataFrame:
    """Star edges (src, dst) from each customer to the smallest customer sharing a contact."""
    by_email = customers.filter(F.col("email").isNotNull() & (F.col("email") != F.lit(UNKNOWN_EMAIL))).select(
        "customer_id", F.concat(F.lit("e:"), F.col("email")).alias("_contact")
    )
    by_phone = customers.filter(F.col("phone").isNotNull()).select(
        "customer_id", F.concat(F.lit("p:"), F.col("phone")).alias("_contact")
    )
    members = by_email.unionByName(by_phone)
    hubs = members.groupBy("_contact").agg(F.min("customer_id").alias("dst"))
    return (
        members.join(hubs, "_contact")
        .filter(F.col("customer_id") != F.col("dst"))
        .select(F.col("customer_id").alias("src"), "dst")
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component."""
    shared_dir(nodes.sparkSession)
    undirected = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    undirected = undirected.checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    total = _label_total(labels)
    while True:  # ends: labels only decrease and are bounded below
        # A node's candidate labels: its own and each neighbour's.
        seen = undirected.join(labels.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), "label")
        seen = seen.groupBy("node").agg(F.min("label").alias("label"))
        # The node that names a label hears of smaller ones too, or chains in no order would take a round per link.
        named = seen.join(labels.select("node", F.col("label").alias("_named")), "node").select(F.col("_named").alias("node"), "label")
        offered = seen.unionByName(named)
        step = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: adopt the label of the node named by the label.
        labels = (
            step.join(step.select(F.col("node").alias("label"), F.col("label").alias("_via")), "label", "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("_via"), F.col("label"))).alias("label"))
        ).checkpoint()
        # No label rises, so an unchanged total means no label changed.
        new_total = _label_total(labels)
        if new_total == total:
            return labels
        total = new_total


def _label_total(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]


def identity_clusters(customers: DataFrame) -> DataFrame:
    """One row per clean customer with ``cluster_id``, the smallest customer number of its cluster."""
    nodes = customers.select(F.col("customer_id").alias("node"))
    labels = connected_components(nodes, contact_edges(customers))
    return labels.select(F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"))
