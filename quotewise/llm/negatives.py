"""Hard negatives: rows of another label that score almost like a positive.

Both searches, for the best rows of the same label and for those of other
labels inside a score window, are threshold joins. A block of rows is indexed
by dimension, strongest first. The tail of a vector whose norm, times that of
any anchor's tail, stays below the threshold is left out of the index.
Partial scores are added up over the index, and a row is looked at in full
only if what is left of both norms could still lift it over the threshold.
Thresholds start high and fall until the windows are full.

The first block of rows runs alone. The scores with which it fills a window
are lower bounds for all other blocks, which therefore need one pass and
return little.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.dense import equal_once, matrix, packed
from quotewise.llm.tables import stored

#: Rows and windows that one task compares.
BLOCK_ROWS = 10_000
BLOCK_WINDOWS = 500
#: Dimensions that are added up at a time.
SLICE = 8
_ROOM = 1 + 1e-9


def _tail_norms(x: np.ndarray) -> np.ndarray:
    """Norm of each row from every slice of dimensions on, and 0 behind the last."""
    squares = np.add.reduceat(x * x, np.arange(0, x.shape[1], SLICE), axis=1)
    tails = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
    return np.hstack([tails, np.zeros((len(x), 1))]) * _ROOM


def scores_above(x: np.ndarray, tails: np.ndarray, q: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Inner products of all ``q`` with all ``x`` where they reach the ``least``
    of their ``q``, minus infinity elsewhere."""
    own = _tail_norms(q)
    covered = tails * own.max(axis=0) < least.min()
    indexed = np.where(covered.any(axis=1), covered.argmax(axis=1), tails.shape[1] - 1)
    order = np.argsort(-indexed, kind="stable")
    depth = indexed[order]
    score = np.zeros((len(q), len(x)))
    for part in range(tails.shape[1] - 1):
        # Postings of these dimensions: the rows whose index reaches so far.
        n = int(np.searchsorted(-depth, -part, side="left"))
        if not n:
            break
        dims = slice(part * SLICE, (part + 1) * SLICE)
        score[:, :n] += q[:, dims] @ x[order[:n], dims].T
    possible = score + own[:, depth] * tails[order, depth] >= least[:, None]
    open_end = depth < tails.shape[1] - 1
    out = np.full(score.shape, -np.inf)
    for i in range(len(q)):
        found = np.flatnonzero(possible[i])
        full = np.where(open_end[found], 0.0, score[i, found])
        rest = found[open_end[found]]
        if len(rest):
            full[open_end[found]] = x[order[rest]] @ q[i]
        out[i, order[found]] = np.where(full >= least[i], full, -np.inf)
    return out


def _search(rows: pa.Table, windows: pa.Table, take: int) -> pa.Table:
    """The first ``take`` rows of each window in one block of rows."""
    out: dict[str, list] = {"window": [], "vec_id": [], "score": []}
    if rows.num_rows and windows.num_rows:
        x, q = matrix(rows.column("vector")), matrix(windows.column("vector"))
        order = np.argsort(-(x * x).sum(axis=0), kind="stable")
        x, q = np.ascontiguousarray(x[:, order]), np.ascontiguousarray(q[:, order])
        labels = pa.chunked_array([*rows.column("label").chunks, *windows.column("label").chunks]).combine_chunks().dictionary_encode()
        codes = (pa.concat_arrays(labels.chunks) if isinstance(labels, pa.ChunkedArray) else labels).indices.to_numpy()
        label, wanted = codes[: len(x)], codes[len(x) :]
        same = windows.column("same").to_numpy()
        low, high = windows.column("low").to_numpy(), windows.column("high").to_numpy()
        floor = windows.column("floor").to_numpy()
        tails = _tail_norms(x)
        top = np.minimum(high, np.sqrt((q * q).sum(axis=1)) * tails[:, 0].max())
        bottom = np.maximum(low, -np.sqrt((q * q).sum(axis=1)) * tails[:, 0].max() - 1)
        gap = np.maximum(np.abs(top) / 8, 1.0)
        least = np.where(np.isfinite(floor), np.maximum(floor, bottom), np.maximum(top - gap, bottom))
        ids, name = rows.column("ids").to_pylist(), windows.column("window").to_pylist()
        live = np.flatnonzero(top >= bottom)
        while len(live):
            score = scores_above(x, tails, q[live], least[live])
            full = np.zeros(len(live), bool)
            for i, w in enumerate(live.tolist()):
                found = np.flatnonzero((score[i] > -np.inf) & (score[i] <= high[w]) & ((label == wanted[w]) == same[w]))
                full[i] = len(found) >= take or least[w] <= bottom[w] or np.isfinite(floor[w])
                if not full[i] or not len(found):
                    continue
                value = score[i, found]
                if len(found) > take:
                    found = found[value >= np.partition(value, -take)[-take]]
                best = sorted((-score[i, r], v) for r in found.tolist() for v in ids[r])[:take]
                out["window"] += [name[w]] * len(best)
                out["vec_id"] += [v for _, v in best]
                out["score"] += [int(-s) for s, _ in best]
            live = live[~full]
            gap[live] *= 2
            least[live] = np.maximum(top[live] - gap[live], bottom[live])
    return pa.table({"window": pa.array(out["window"], pa.binary()), "vec_id": pa.array(out["vec_id"], pa.int64()), "score": pa.array(out["score"], pa.int64())})


def _first(found: DataFrame, take: int) -> DataFrame:
    """The best ``take`` rows of each window, numbered."""
    order = Window.partitionBy("window").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= take)


def best_in_windows(rows: DataFrame, windows: DataFrame, take: int) -> DataFrame:
    """The ``take`` rows with the highest scores in each window, ties to the
    smaller ``vec_id``: ``window``, ``vec_id``, ``score``, ``place``.

    ``rows`` hold ``label``, ``vector``, ``ids``; a window holds its name, a
    ``vector``, ``label``, whether rows must have the ``same`` label, and the
    scores it reaches from (``low``) and to (``high``). All rows meet all
    windows, in blocks of bounded size.
    """
    rows = rows.withColumn("dims", F.octet_length("vector"))
    windows = windows.withColumn("dims", F.octet_length("vector"))
    n_rows, n_windows = rows.count(), windows.count()
    chunks, blocks = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_windows // BLOCK_WINDOWS))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("label", "vector"), F.lit(chunks)))
    windows = windows.withColumn("block", F.pmod(F.xxhash64("window"), F.lit(blocks)))
    keys = ["dims", "chunk", "block"]

    def met(part: DataFrame, asked: DataFrame, numbers) -> DataFrame:
        left = part.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        right = asked.withColumn("chunk", F.explode(numbers))
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(lambda x, w: _search(x, w, take), "window binary, vec_id long, score long")

    none = F.lit(float("-inf"))
    start = stored(met(rows.where("chunk = 0"), windows.withColumn("floor", none), F.array(F.lit(0).cast("long"))), "first-block")
    if chunks == 1:
        return _first(start, take)
    bound = start.groupBy("window").agg(F.when(F.count("*") >= take, F.min("score")).cast("double").alias("floor"))
    known = windows.join(bound, "window", "left").withColumn("floor", F.coalesce("floor", none))
    rest = met(rows.where("chunk > 0"), known, F.sequence(F.lit(1).cast("long"), F.lit(chunks - 1).cast("long")))
    return _first(start.unionByName(rest), take)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same
    label, the first ``negatives`` rows of other labels whose score lies between
    ``low_percent`` and ``high_percent`` of the positive's.

    ``vectors`` and ``anchors`` hold ``vec_id``, ``label`` and an ``embedding`` of
    whole numbers; a score is the inner product with the anchor, exact below
    2^53. Higher scores come first, then smaller ids. Returned are ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without id or label, and vectors that are null, empty or not finite,
    take no part; vectors of other lengths never meet. A row is never its own
    positive. Repeated rows count separately, a repeated anchor once. Other
    columns are ignored. Without rows or anchors the result is empty.
    """
    columns = ["vec_id", F.col("label").cast("string").alias("label"), "embedding"]
    named = "vec_id is not null and label is not null"
    rows = stored(equal_once(packed(vectors.where(named).select(*columns)), ["label", "vector"], max(positives + 1, negatives)), "labelled-vectors")
    asked = packed(anchors.where(named).select(*columns)).distinct()
    asked = stored(asked.withColumn("name", F.unhex(F.md5(F.concat("vector", F.encode("label", "UTF-8"))))), "anchors")

    alike = asked.select(F.col("name").alias("window"), "label", "vector").dropDuplicates(["window"])
    free = alike.withColumn("same", F.lit(True)).withColumn("low", F.lit(float("-inf"))).withColumn("high", F.lit(float("inf")))
    near = stored(best_in_windows(rows, free, positives + 1), "positives")
    others = asked.select("name", F.col("vec_id").alias("anchor_id")).join(near, F.col("name") == F.col("window")).where("anchor_id <> vec_id")
    order = Window.partitionBy("anchor_id", "name").orderBy(F.col("score").desc(), "vec_id")
    chosen = others.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives)
    # Anchors with equal vectors and labels share the windows of equal scores.
    window = F.concat("name", F.encode(F.col("positive_score").cast("string"), "UTF-8"))
    chosen = stored(chosen.select("anchor_id", "name", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).withColumn("window", window), "pairs")

    limits = chosen.select("window", "name", "positive_score").distinct().join(alike.withColumnRenamed("window", "name"), "name").select(
        "window", "label", "vector", F.lit(False).alias("same"),
        F.ceil(F.col("positive_score") * low_percent / F.lit(100)).cast("double").alias("low"),
        F.floor(F.col("positive_score") * high_percent / F.lit(100)).cast("double").alias("high"),
    )
    found = best_in_windows(rows, stored(limits, "windows"), negatives)
    return chosen.join(found, "window").select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
