"""Nearest neighbours in few dimensions, checked in all of them.

Every vector is projected on a few random directions with normal components.
If two vectors lie ``d`` apart, the squared distance of their projections,
divided by ``d^2``, follows a chi-square distribution, whatever their
dimension. So a search walks through projected neighbours, nearest first,
measures each in full, and stops once a vector nearer than the worst one
found would, with the wanted probability, have been met already.

Projected vectors are indexed by kd-trees: one, fitted on a bounded sample,
deals them into cells, and each cell has its own. A query first searches its
home cell; what it finds there tells which other cells it must visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.dense import equal_once, matrix, packed
from quotewise.llm.tables import stored

DIRECTIONS = 12
#: Vectors of a cell that one task searches, queries it answers, vectors of a leaf.
CELL_ROWS, CELL_QUERIES, LEAF_ROWS = 10_000, 500, 250
#: Rows that the tree of cells is fitted on, and its greatest depth.
SAMPLE_ROWS, MOST_DEPTH = 50_000, 12


def chi_square_quantile(p: float, freedom: int) -> float:
    """The value below which a chi-square variable with an even number of
    degrees of freedom lies with probability ``p``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))

    low, high = 0.0, 1e4
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < p else (low, middle)
    return high


def grow(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A complete kd-tree: split dimension and value of each inner node,
    numbered from 1 so that the children of ``i`` are ``2i`` and ``2i + 1``."""
    dim, value = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
    parts = {1: points}
    for node in range(1, 1 << depth):
        part = parts.pop(node)
        if len(part):
            dim[node] = np.argmax(part.max(axis=0) - part.min(axis=0))
            value[node] = np.median(part[:, dim[node]])
        right = part[:, dim[node]] > value[node]
        parts[2 * node], parts[2 * node + 1] = part[~right], part[right]
    return dim, value


def leaves(points: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The leaf of each point, from 0."""
    dim, value = tree
    node, every = np.ones(len(points), np.int64), np.arange(len(points))
    while len(node) and node[0] < len(dim):
        node = 2 * node + (points[every, dim[node]] > value[node])
    return node - len(dim)


def boxes(tree: tuple[np.ndarray, np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corner of each leaf's part of space."""
    dim, value = tree
    low, high = np.full((2 * len(dim), width), -np.inf), np.full((2 * len(dim), width), np.inf)
    for node in range(1, len(dim)):
        for child in (2 * node, 2 * node + 1):
            low[child], high[child] = low[node], high[node]
        high[2 * node, dim[node]] = low[2 * node + 1, dim[node]] = value[node]
    return low[len(dim) :], high[len(dim) :]


def _gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    out = np.zeros((len(points), len(low)))
    for j in range(points.shape[1]):
        p = points[:, j, None]
        out += np.maximum(np.maximum(low[:, j] - p, p - high[:, j]), 0) ** 2
    return out


def project(x: np.ndarray) -> np.ndarray:
    """Coordinates on the random directions, which depend on the length only."""
    return x @ np.random.default_rng(x.shape[1]).standard_normal((x.shape[1], DIRECTIONS))


def _projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        size = np.array([len(v) for v in vectors])
        flat = np.zeros((len(vectors), DIRECTIONS))
        for n in np.unique(size):
            some = np.flatnonzero(size == n)
            flat[some] = project(np.stack([np.frombuffer(vectors[i], np.float64) for i in some]))
        point = pa.array([row.tobytes() for row in flat], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns, point], [*batch.schema.names, "point"])


def _with_point(rows: DataFrame) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(_projected, f"{schema}, point binary")


def _search(rows: pa.Table, queries: pa.Table, take: int, limit: float) -> pa.Table:
    """The ``take`` nearest rows found for each query in one part of a cell."""
    out: dict[str, list] = {"name": [], "vec_id": [], "score": []}
    if rows.num_rows and queries.num_rows:
        x, p = matrix(rows.column("vector")), matrix(rows.column("point"))
        q, at = matrix(queries.column("vector")), matrix(queries.column("point"))
        tree = grow(p, max(0, math.ceil(math.log2(len(p) / LEAF_ROWS))))
        leaf = leaves(p, tree)
        order = np.argsort(leaf, kind="stable")
        x, p, ids = x[order], p[order], rows.column("ids").take(pa.array(order)).to_pylist()
        names, begin = np.unique(leaf[order], return_index=True)
        end = np.append(begin[1:], len(p))
        low = np.array([p[i:j].min(axis=0) for i, j in zip(begin, end)])
        high = np.array([p[i:j].max(axis=0) for i, j in zip(begin, end)])
        gaps = _gaps(at, low, high)
        key = queries.column("name").to_pylist()
        for i, worst in enumerate(queries.column("worst").to_pylist()):
            found, far = np.empty(0, np.int64), np.empty(0)
            for part in np.argsort(gaps[i], kind="stable").tolist():
                if gaps[i, part] > limit * worst:
                    break  # the stopping test: nothing nearer would have been this far away
                some = slice(begin[part], end[part])
                near = begin[part] + np.flatnonzero(((p[some] - at[i]) ** 2).sum(axis=1) <= limit * worst)
                found = np.append(found, near)
                far = np.append(far, ((x[near] - q[i]) ** 2).sum(axis=1))
                if len(far) >= take:
                    worst = min(worst, float(np.partition(far, take - 1)[take - 1]))
                    found, far = found[far <= worst], far[far <= worst]
            best = sorted((d, v) for d, r in zip(np.sqrt(far).tolist(), found.tolist()) for v in ids[r])[:take]
            out["name"] += [key[i]] * len(best)
            out["vec_id"] += [v for _, v in best]
            out["score"] += [d for d, _ in best]
    return pa.table({"name": pa.array(out["name"], pa.binary()), "vec_id": pa.array(out["vec_id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, found: float = 0.98) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries`` by
    Euclidean distance, ties to the smaller id: ``query_id``, ``rank``,
    ``vec_id``, ``score`` (the distance, from the original vectors).

    Both hold ``vec_id`` and ``embedding``; rows with the query's own id are no
    candidates. Each true neighbour is found with a probability of at least
    ``found``. Every row is indexed; only the tree that deals rows into cells is
    fitted on a sample of ``SAMPLE_ROWS``.

    Rows without id and vectors that are null, empty, zero or not finite take
    no part; vectors of other lengths never meet. Repeated rows count
    separately, a repeated query once. Other columns are ignored. With fewer
    than ``k`` candidates all are returned; without rows the result is empty.
    """
    def usable(df: DataFrame) -> DataFrame:
        some = df.where("vec_id is not null").select("vec_id", "embedding").where(F.exists("embedding", lambda v: v != 0))
        return packed(some)

    name = F.unhex(F.md5("vector"))
    limit = chi_square_quantile(found, DIRECTIONS)
    rows = stored(_with_point(equal_once(usable(vectors), ["vector"], k + 1)), "projected")
    asked = stored(usable(queries).distinct().withColumn("name", name), "queries")

    total = rows.count()
    part = F.pmod(F.xxhash64("vector", F.lit(1)), F.lit(1 << 30)) < (1 << 30) * min(1.0, SAMPLE_ROWS / max(total, 1))
    sample = rows.where(part).select("point").toArrow().column("point")
    depth = min(MOST_DEPTH, max(0, math.ceil(math.log2(max(total, 1) / CELL_ROWS))))
    tree = grow(matrix(sample) if len(sample) else np.zeros((0, DIRECTIONS)), depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = leaves(matrix(batch.column("point")), tree) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int64())], [*batch.schema.names, "cell"])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = boxes(tree, DIRECTIONS)
        for batch in batches:
            worst = batch.column("worst").to_numpy()
            near = _gaps(matrix(batch.column("point")), low, high) <= limit * worst[:, None] if batch.num_rows else np.zeros((0, 1), bool)
            query, cell = np.nonzero(near)
            again = batch.take(pa.array(query))
            yield pa.RecordBatch.from_arrays([*again.columns, pa.array(cell, pa.int64())], [*again.schema.names, "cell"])

    def with_cell(df: DataFrame, deal) -> DataFrame:
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
        return df.mapInArrow(deal, f"{schema}, cell long")

    where = ["dims", "cell"]
    celled = with_cell(rows, place).withColumn("dims", F.octet_length("vector"))
    # A cell that outgrew its size, by a poor sample or the tree's depth, is searched in parts.
    sizes = stored(celled.groupBy(where).agg(F.ceil(F.count("*") / CELL_ROWS).alias("parts")), "cells")
    celled = celled.join(sizes, where).withColumn("part", F.pmod(F.xxhash64("vector"), F.col("parts"))).drop("parts")

    def search(visiting: DataFrame) -> DataFrame:
        blocks = visiting.groupBy(*where, "part").agg(F.ceil(F.count("*") / CELL_QUERIES).alias("blocks"))
        left = celled.join(blocks, [*where, "part"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
        right = visiting.join(blocks, [*where, "part"]).withColumn("block", F.pmod(F.xxhash64("name"), F.col("blocks"))).drop("blocks")
        keys = [*where, "part", "block"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
            lambda x, q: _search(x, q, k + 1, limit), "name binary, vec_id long, score double"
        )

    distinct = _with_point(asked.select("name", "vector").dropDuplicates(["name"])).withColumn("dims", F.octet_length("vector")).withColumn("worst", F.lit(float("inf")))
    home = stored(with_cell(distinct, place).withColumn("part", F.lit(0).cast("long")), "home-cells")
    start = stored(search(home), "home-neighbours")
    bound = start.groupBy("name").agg(F.when(F.count("*") > k, F.max(F.col("score") * F.col("score") * (1 + 1e-12))).alias("worst"))
    known = home.select("name", "vector", "point", "dims").join(bound, "name", "left").withColumn("worst", F.coalesce("worst", F.lit(float("inf"))))
    others = with_cell(known, visits).join(sizes, where).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    others = stored(others.join(home.select("name", "cell", "part"), ["name", "cell", "part"], "left_anti"), "visits")
    near = start.unionByName(search(others))

    own = asked.select("name", F.col("vec_id").alias("query_id"))
    first = Window.partitionBy("name").orderBy("score", "vec_id")
    near = near.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    order = Window.partitionBy("query_id", "name").orderBy("score", "vec_id")
    answers = own.join(near, "name").where("vec_id <> query_id").withColumn("rank", F.row_number().over(order).cast("int"))
    return answers.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
