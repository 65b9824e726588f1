"""Connected components of a (node, identifier) membership table.

Nodes sharing an identifier are linked. Instead of all pairs per identifier
(quadratic in a large household or a hot payment hash), each node links to
the smallest node holding that identifier: a linear edge table. Components
then follow from alternating large-star and small-star rounds (Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014), which converge in
a logarithmic number of rounds. Each round's edges are checkpointed to the
cluster's checkpoint folder so lineage stays short and a lost executor only
repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 64


def star_edges(membership: DataFrame, node: str = "node", ident: str = "ident") -> DataFrame:
    """(src, dst) edges: every holder of an identifier to its smallest holder."""
    m = membership.where(F.col(node).isNotNull() & F.col(ident).isNotNull()).select(
        F.col(node).alias("n"), F.col(ident).alias("i")).distinct()
    hub = m.groupBy("i").agg(F.min("n").alias("h"))
    return m.join(hub, "i").where(F.col("n") != F.col("h")).select(
        F.col("n").alias("src"), F.col("h").alias("dst"))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = sym.groupBy("src").agg(F.min("dst").alias("_m"))
    mins = mins.withColumn("_m", F.least("src", "_m"))
    return sym.join(mins, "src").where(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.col("_m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct()
    mins = oriented.groupBy("u").agg(F.min("v").alias("_m"))
    nbrs = oriented.join(mins, "u").where(F.col("v") != F.col("_m")).select(
        F.col("v").alias("src"), F.col("_m").alias("dst"))
    own = mins.select(F.col("u").alias("src"), F.col("_m").alias("dst"))
    return nbrs.unionByName(own).distinct()


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, component) for every node that appears in ``edges``; component = smallest node.

    Raises if the round limit is reached before a fixed point.
    """
    from marketloom.session import checkpoint_root
    checkpoint_root(edges.sparkSession)
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    n_edges = current.count()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        # Neither side repeats an edge, so equal sizes and no new edge mean equal edges.
        n_next = nxt.count()
        same = n_next == n_edges and nxt.join(current, ["src", "dst"], "left_anti").isEmpty()
        current, n_edges = nxt, n_next
        if same:
            nodes = current.select(F.col("src").alias("node")).unionByName(
                current.select(F.col("dst").alias("node"))).distinct()
            label = current.groupBy("src").agg(F.min("dst").alias("component"))
            out = nodes.join(label.withColumnRenamed("src", "node"), "node", "left")
            return out.select("node", F.coalesce("component", "node").alias("component"))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")
