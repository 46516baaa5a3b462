"""Joins on quantities and times that need an order, not an equal key.

* :func:`match_ranges` lays two rows of adjoining ranges side by side and
  returns where they overlap.
* :func:`count_above` counts, for each probe, the rows of its key that are
  both late enough and high enough, and finds the earliest of them.

Both are sweeps over sorted rows, not joins that compare. A key of any size is
cut into chunks at values drawn from its own rows (:func:`cut_points`), and what
a chunk needs from the others is carried in a table with one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.operators.sequence import co_partitioned
from quotewise.sources.sinks import work_root

#: Rows between two cuts of a key, on average.
CHUNK_ROWS = 500_000
#: Probes that one task answers at a time.
PROBE_ROWS = 200_000


def cut_points(rows: DataFrame, keys: Sequence[str], value: str, row_id: str, every: int | None = None) -> DataFrame:
    """Sorted ``_cuts`` per key: the ``value`` of one row in ``every``, chosen by a
    hash of ``row_id``. A key with few rows mostly has none. The table
    holds one number per ``every`` rows in all, so it can be broadcast."""
    work_root(rows.sparkSession)
    chosen = rows.where(F.pmod(F.xxhash64(row_id), F.lit(every or CHUNK_ROWS)) == 0)
    return chosen.groupBy(*keys).agg(F.array_sort(F.collect_set(value)).alias("_cuts")).checkpoint()


def with_chunk(rows: DataFrame, cuts: DataFrame, keys: Sequence[str], value: str, out: str = "_chunk") -> DataFrame:
    """Add how many of its key's cuts lie below a row's ``value``, by binary search."""
    joined = rows.join(F.broadcast(cuts), list(keys), "left")

    def step(at: Column, size: Column) -> Column:
        return F.when(F.try_element_at("_cuts", at + size) < F.col(value), at + size).otherwise(at)

    sizes = F.array(*[F.lit(1 << i) for i in range(24, -1, -1)])
    return joined.withColumn(out, F.when(F.col("_cuts").isNull(), 0).otherwise(F.aggregate(sizes, F.lit(0), step))).drop("_cuts")


def match_ranges(left: DataFrame, right: DataFrame, keys: Sequence[str], end: str, every: int | None = None) -> DataFrame:
    """Where the ranges of two sides overlap: ``keys``, ``left`` and ``right`` (the
    rows as structs) and the ``amount`` they share.

    On each side the ranges of a key adjoin: the first starts at 0, each other
    one at the ``end`` of the one before. All ends, sorted, cut the axis into
    pieces that lie in one range of either side: the next to end.
    """
    keys = list(keys)
    l_row, r_row = F.struct(*left.columns), F.struct(*right.columns)
    l_type, r_type = left.select(l_row.alias("r")).schema["r"].dataType, right.select(r_row.alias("r")).schema["r"].dataType
    ends = left.select(*keys, F.col(end).alias("_x"), l_row.alias("left"), F.lit(None).cast(r_type).alias("right")).unionByName(
        right.select(*keys, F.col(end).alias("_x"), F.lit(None).cast(l_type).alias("left"), r_row.alias("right"))
    )
    ends = with_chunk(ends, cut_points(ends, keys, "_x", "_x", every), keys, "_x")
    # From the highest end down: the last row seen of a side is the next to end.
    down = Window.partitionBy(*keys, "_chunk").orderBy(F.col("_x").desc())
    so_far = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.select(
        *keys, "_chunk", "_x", F.lead("_x").over(down).alias("_from"),
        *[F.last(side, ignorenulls=True).over(so_far).alias(side) for side in ("left", "right")],
    )
    chunks = ends.groupBy(*keys, "_chunk").agg(
        F.max("_x").alias("_top"), *[F.min_by(s, F.when(F.col(s).isNotNull(), F.col("_x"))).alias(f"_{s}") for s in ("left", "right")]
    )
    later = Window.partitionBy(*keys).orderBy(F.col("_chunk").desc())
    carry = chunks.select(
        *keys, "_chunk", F.lead("_top").over(later).alias("_before"),
        *[F.last(f"_{s}", ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_{s}") for s in ("left", "right")],
    )
    whole = pieces.join(co_partitioned(carry, [*keys, "_chunk"]), [*keys, "_chunk"]).select(
        *keys, F.coalesce("left", "_left").alias("left"), F.coalesce("right", "_right").alias("right"),
        (F.col("_x") - F.coalesce("_from", "_before", F.lit(0))).alias("amount"),
    )
    return whole.where("amount > 0 and left is not null and right is not null")


def late_and_high(order: np.ndarray, value: np.ndarray, since: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each probe, how many rows with ``order >= since`` have ``value > least``,
    and the first of them (-1 for none). ``order`` ascends.

    The rows from a point on are a handful of blocks whose sizes are powers of
    two. Each size is sorted by value once, and a probe looks up its place.
    """
    n = len(order)
    ranked = np.sort(value)
    rank, wanted = np.searchsorted(ranked, value, "left"), np.searchsorted(ranked, least, "right")
    block = np.searchsorted(order, since, "left")
    count, first = np.zeros(len(since), np.int64), np.full(len(since), n)
    size = 1
    while size < 2 * n:
        asked = np.flatnonzero((block % 2 == 1) | (block == 0) & (size >= n))
        asked = asked[block[asked] * size < n]
        if len(asked):
            key = np.arange(n) // size * (n + 1) + rank
            by_value = np.argsort(key, kind="stable")
            ends = np.minimum((block[asked] + 1) * size, n)
            at = np.searchsorted(key[by_value], block[asked] * (n + 1) + wanted[asked], "left")
            count[asked] += ends - at
            # Earliest row from each place to the end of its block.
            padded = np.full(-(-n // size) * size, n)
            padded[:n] = by_value
            earliest = np.minimum.accumulate(padded.reshape(-1, size)[:, ::-1], axis=1)[:, ::-1].ravel()
            some = at < ends
            first[asked[some]] = np.minimum(first[asked[some]], earliest[at[some]])
        done = (block == 0) & (size >= n)
        block = np.where(done, n, (block + 1) // 2)
        size *= 2
    return count, np.where(first < n, first, -1)


def _answer(rows: pa.Table, probes: pa.Table) -> pa.Table:
    """Probes against the rows of their own chunk."""
    rows = rows.sort_by([("_t", "ascending"), ("_id", "ascending")])
    t, v = rows.column("_t").to_numpy(), rows.column("_v").to_numpy()
    count, first = late_and_high(t, v, probes.column("_since").to_numpy(), probes.column("_least").to_numpy())
    some = count > 0
    found = rows.take(pa.array(first[some]))
    return pa.table({"_probe": probes.column("_probe").filter(pa.array(some)), "_n": count[some], "_t": found.column("_t"), "_id": found.column("_id")})


def _later_chunks(rows: DataFrame, probes: DataFrame, keys: list[str], every: int | None) -> DataFrame:
    """Probes against the chunks after their own, which only ``_v`` must pass.

    Later chunks fall into blocks of 1, 2, 4 ... chunks, of which a probe needs
    one per size at most. A block is swept once from its highest value down.
    """
    sizes = F.sequence(F.lit(0), F.ceil(F.log2(F.col("_last") + 1)).cast("int"))
    last = F.broadcast(rows.groupBy(*keys).agg(F.max("_chunk").alias("_last")).where("_last > 0"))
    spread = rows.where("_chunk > 0").join(last, keys).withColumn("_size", F.explode(sizes))
    spread = spread.withColumn("_block", F.expr("shiftright(_chunk, _size)"))
    asked = probes.join(last, keys).where("_chunk < _last").withColumn("_size", F.explode(sizes))
    asked = asked.withColumn("_block", F.expr("shiftright(_chunk + shiftleft(1, _size), _size)")).where("_block % 2 = 1")
    by_value = cut_points(rows, keys, "_v", "_id", every)
    place = [*keys, "_size", "_block", "_high"]
    row = F.struct("_t", "_id")
    both = with_chunk(spread, by_value, keys, "_v", "_high").select(*place, "_v", row.alias("_row"), F.lit(None).cast("long").alias("_probe")).unionByName(
        with_chunk(asked, by_value, keys, "_least", "_high").select(*place, F.col("_least").alias("_v"), F.lit(None).cast("struct<_t:long,_id:long>").alias("_row"), "_probe")
    )
    # Rows equal to a probe's limit do not pass it: the probe comes first.
    down = Window.partitionBy(*place).orderBy(F.col("_v").desc(), F.col("_probe").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = both.withColumn("_n", F.count("_row").over(down)).withColumn("_row", F.min("_row").over(down)).where("_probe is not null")
    higher = Window.partitionBy(*place[:-1]).orderBy(F.col("_high").desc()).rowsBetween(Window.unboundedPreceding, -1)
    chunks = both.groupBy(*place).agg(F.count("_row").alias("_m"), F.min("_row").alias("_first"))
    carry = chunks.select(*place, F.coalesce(F.sum("_m").over(higher), F.lit(0)).alias("_m"), F.min("_first").over(higher).alias("_first"))
    met = swept.join(co_partitioned(carry, place), place).withColumn("_row", F.least("_row", "_first"))
    return met.select("_probe", (F.col("_n") + F.col("_m")).alias("_n"), "_row._t", "_row._id").where("_n > 0")


def count_above(
    rows: DataFrame, probes: DataFrame, keys: Sequence[str], time: str, row_id: str, value: str, probe_id: str, since: str, least: str,
    every: int | None = None,
) -> DataFrame:
    """For each probe that any row meets: ``probe_id``, ``n`` (rows of its key with
    ``time >= since`` and ``value > least``), and ``first_at`` and ``first_id`` of the
    earliest one, ties to the smallest ``row_id``.

    Ids must be ``long`` and unique, and keys, times and numbers not null or NaN. Rows are
    cut by time: a probe searches its own chunk (:func:`late_and_high`), and
    only keys of several chunks need more.
    """
    keys = list(keys)
    r = rows.select(*keys, F.unix_micros(time).alias("_t"), F.col(row_id).alias("_id"), F.col(value).cast("double").alias("_v"))
    p = probes.select(*keys, F.col(probe_id).alias("_probe"), F.unix_micros(since).alias("_since"), F.col(least).cast("double").alias("_least"))
    cuts = cut_points(r, keys, "_t", "_id", every)
    r, p = with_chunk(r, cuts, keys, "_t"), with_chunk(p, cuts, keys, "_since")
    place = [*keys, "_chunk"]
    blocks = p.groupBy(*place).agg(F.ceil(F.count("*") / PROBE_ROWS).alias("_blocks"))
    left = r.join(blocks, place).withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))).drop("_blocks")
    right = p.join(blocks, place).withColumn("_block", F.pmod(F.xxhash64("_probe"), F.col("_blocks"))).drop("_blocks")
    group = [*place, "_block"]
    own = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(_answer, "_probe long, _n long, _t long, _id long")
    every_part = own.unionByName(_later_chunks(r, p, keys, every))
    first = F.min(F.struct("_t", "_id"))
    return every_part.groupBy("_probe").agg(F.sum("_n").alias("n"), first.alias("_first")).select(
        F.col("_probe").alias(probe_id), "n", F.timestamp_micros("_first._t").alias("first_at"), F.col("_first._id").alias("first_id")
    )
