"""Connected components of a link table, with the work spread over the cluster.

Each round contracts the links twice.  First every node hands its larger neighbours its smallest
neighbour; then it hands its smaller ones the same.  Links end up as stars around the smallest node
of each component, in a number of rounds that grows with the logarithm of a chain's length.  Minima
are aggregated before they are joined back, so a node with very many links never sits in one task
as a list.  Each round is checkpointed in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.session import shared_dir


def _hand_over(links: DataFrame, to_larger: bool) -> DataFrame:
    """Replace each link (a, b) by links from a's neighbours to a's smallest neighbour."""
    if to_larger:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        ends = ends.filter(F.col("b") > F.col("a"))
    else:
        ends = links
        least = ends.groupBy("a").agg(F.min("b").alias("m"))
    moved = ends.join(least, "a").select(F.col("b").alias("x"), "m")
    if not to_larger:
        moved = moved.unionByName(least.select(F.col("a").alias("x"), "m"))
    return (
        moved.filter(F.col("x") != F.col("m"))
        .select(F.greatest("x", "m").alias("a"), F.least("x", "m").alias("b"))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """One row (node, root) for every linked node but the roots; root is the smallest node it reaches.

    ``links`` has two columns of one orderable type; nulls, self-links and repeats are ignored.  A
    node without a row is its own root.  An empty table gives an empty result.
    """
    shared_dir(links.sparkSession)
    x, y = (F.col(f"`{c}`") for c in links.columns[:2])
    links = (
        links.filter(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct().checkpoint()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = _hand_over(_hand_over(links, True), False).checkpoint()
