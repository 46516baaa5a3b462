"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation: every node starts with its own name as label and
repeatedly takes the smallest label among itself and its neighbours, until
no label changes. Each round is one join and one grouped ``min``, which
Spark combines inside partitions first, so a hub node with millions of
edges is reduced before the shuffle. Rounds grow with the graph's diameter,
not its size. Labels are checkpointed every round so the plan stays short
and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.sources.sinks import work_root


def undirected_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Both directions of every edge, self-loops and repeats removed."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(node, component)``: component is the smallest node name reachable
    from the node, itself included. Nodes are the endpoints of ``edges``."""
    spark = edges.sparkSession
    work_root(spark)
    both = undirected_edges(edges, src, dst).checkpoint()
    nodes = (
        edges.select(F.col(src).alias("node"))
        .unionByName(edges.select(F.col(dst).alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    labels = nodes.withColumn("component", F.col("node")).checkpoint()
    while True:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.min("component").alias("offer")
        )
        updated = (
            labels.join(offered, "node", "left")
            .select("node", F.least("component", F.coalesce("offer", "component")).alias("component"), "component")
            .toDF("node", "component", "before")
            .checkpoint()
        )
        if updated.where(F.col("component") != F.col("before")).isEmpty():
            return updated.select("node", "component")
        labels = updated.select("node", "component")


def with_component_size(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count("*").alias("component_size"))
    return components.join(sizes, "component").select("node", "component", "component_size")
