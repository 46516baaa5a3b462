"""Groups of linked rows: union-find inside partitions, then star contraction.

Every partition of the link table first joins its own links with a
union-find, so it passes on at most one link per node it has seen. The rest
is the alternation of two steps that hang all neighbours of a node on their
smallest member; each is one grouped ``min`` (combined inside partitions, so
a node with millions of links is small before it moves) and one join. The
number of steps grows with the logarithm of a chain's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.sources.sinks import work_root

#: Links that one union-find holds at a time; more are handled in turn.
LOCAL_LINKS = 500_000


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    def stars() -> pd.DataFrame:
        pairs = [(x, r) for x in list(parent) if (r := root(x)) != x]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    for batch in batches:
        for x, y in zip(batch["a"].tolist(), batch["b"].tolist()):
            x, y = root(x), root(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
        if len(parent) > LOCAL_LINKS:
            yield stars()
            parent.clear()
    yield stars()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every end of a link between two different
    ``long`` values: the smallest node reachable. Nulls link nothing."""
    work_root(links.sparkSession)
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    stars = pairs.mapInPandas(_union_find, "a long, b long").distinct().checkpoint()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        stars = (
            large.join(lower, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("s"))
            .select("s.a", "s.b")
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = stars.select(F.col("b").alias("node")).distinct()
    return stars.toDF("node", "component").unionByName(tops.withColumn("component", F.col("node")))
