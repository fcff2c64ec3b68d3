"""Connected components of an undirected graph held as DataFrames, by alternating stars.

Every round rewires each node's larger neighbours to the smallest node it sees, then each node and its
smaller neighbours to the smallest of them. Both steps keep the components and shrink long chains
geometrically, so the number of rounds grows with the logarithm of a component's size. The first step is one
aggregation (a partial minimum per task first) and one join, the second a window over each node's smaller
neighbours. No step reads the one before it twice, so a round shuffles the edges four times. Edges are
checkpointed to the shared checkpoint folder every round: lineage stays short and a lost executor only
recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchwise.sources.workspace import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among itself and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))
    return (both.where(F.col("dst") > F.col("src")).join(smallest, "src")
            .select(F.col("dst").alias("src"), F.col("low").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (``src`` > ``dst`` holds)."""
    linked = edges.withColumn("low", F.min("dst").over(Window.partitionBy("src")))
    return (linked.select(F.explode(F.array("src", "dst")).alias("src"), F.col("low").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def component_stars(edges: DataFrame) -> DataFrame:
    """Reduce ``(src, dst)`` edges over one comparable type to ``(node, component)``.

    ``component`` is the smallest node reachable. Only nodes with an edge to another node are returned,
    without the component's smallest node itself. Edges to NULL or to the node itself are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    state = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        state = tuple(found)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest ``label`` in its component.

    ``nodes`` has ``(node, label)`` with unique ``node``; ``edges`` has ``(src, dst)`` node pairs.
    Returns ``(node, component)``; a node without edges keeps its own label.
    """
    members = nodes.join(component_stars(edges), "node", "left").withColumn("root", F.coalesce("component", "node"))
    lowest = members.groupBy("root").agg(F.min("label").alias("component"))
    return members.select("node", "root").join(lowest, "root").select("node", "component")
