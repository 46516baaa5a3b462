"""Snapshot-level operators: copies, newest rows per key, top-k.

The snapshot tables are append-only and a replayed ingest stores a snapshot
again under the same ``snapshot_id`` with identical values. Jobs that count or
sum rows drop those copies first; jobs that only pick extremes do not need to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_snapshots(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per snapshot id, keeping ``snapshot_id`` and ``columns``
    (every column when ``columns`` is None).

    Rows sharing a snapshot id are copies with equal values in every column,
    so removing duplicate rows over the kept columns leaves exactly one row
    per id. Selecting first keeps column pruning intact down to the scan;
    the ``distinct`` then runs as a hash aggregate that drops copies inside
    each partition before the shuffle (``dropDuplicates`` on the id alone
    plans a sort-based aggregate to carry text columns), and the shuffle
    hashes whole rows, which spreads evenly even when one asset or exchange
    holds many of them.
    """
    if columns is not None:
        df = df.select("snapshot_id", *[c for c in columns if c != "snapshot_id"])
    return df.distinct()


def newest_rows(df: DataFrame, keys: Sequence[str], ts: str = "updated_at") -> DataFrame:
    """All rows carrying the greatest ``ts`` of their key, ties kept.

    A ``rank() == 1`` filter lets Spark insert a partial window group limit
    before the exchange, so each input partition ships only its own newest
    rows per key: a hot key costs no more shuffle than a cold one.
    Null key values form their own group, as in a GROUP BY.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return df.where(F.col(ts).isNotNull()).withColumn("_rank", F.rank().over(w)).where("_rank = 1").drop("_rank")


def newest_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first under ``order``.

    ``order`` must end in a unique column so that the choice is reproducible.
    ``row_number() == 1`` is planned with a partial group limit before the
    shuffle, as in :func:`newest_rows`.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def newest_quote_order() -> list[Column]:
    """Quote choice for a market pair: greatest ``updated_at``, then the
    smallest ``symbol``, then the largest ``snapshot_id``."""
    return [
        F.col("updated_at").desc(),
        F.col("symbol").asc_nulls_last(),
        F.col("snapshot_id").desc(),
    ]


def newest_snapshot_order() -> list[Column]:
    """Greatest ``updated_at``, ties to the largest ``snapshot_id``."""
    return [F.col("updated_at").desc(), F.col("snapshot_id").desc()]


def top_k(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """Global top ``k`` rows under ``order``.

    ``orderBy().limit()`` plans as a take-ordered: each partition keeps its
    own top ``k`` and only those rows meet in one task.
    """
    return df.orderBy(*order).limit(int(k))


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Global top ``k`` with a gapless 1-based ``rank`` column.

    The rank is numbered after the limit, so the unpartitioned window sees
    at most ``k`` rows.
    """
    top = top_k(df, order, k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """Top ``k`` rows of every group with a gapless ``rank``; planned with a
    partial group limit before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= int(k))


def snapshot_count(df: DataFrame) -> DataFrame:
    """Global row count as a one-row DataFrame (``n``)."""
    return df.agg(F.count("*").alias("n"))


def union_snapshots(frames: Sequence[DataFrame], schema) -> DataFrame:
    """UNION ALL of snapshot slices matched by column name onto a typed
    empty frame, duplicates kept; columns a slice lacks become null."""
    out = frames[0].sparkSession.createDataFrame([], schema) if frames else None
    for f in frames:
        out = out.unionByName(f.select(*[c for c in schema.fieldNames() if c in f.columns]), allowMissingColumns=True)
    return out


def latest_per_asset(assets: DataFrame) -> DataFrame:
    """Newest rows of every asset, tied rows kept, copies once.

    Copies of a snapshot share its asset, so deduplicating on
    ``(asset_id, snapshot_id)`` reuses the window's partitioning on
    ``asset_id`` instead of shuffling again.
    """
    return newest_rows(assets, ["asset_id"]).dropDuplicates(["asset_id", "snapshot_id"])


def latest_per_pair(markets: DataFrame) -> DataFrame:
    """Exactly one newest row per pair ``(exchange_id, base_asset)``: greatest
    ``updated_at``, then the smallest ``symbol``, then the largest
    ``snapshot_id``. Rows with a null key or time are left out."""
    rows = markets.where(
        F.col("updated_at").isNotNull() & F.col("exchange_id").isNotNull() & F.col("base_asset").isNotNull()
    )
    return newest_row(rows, ["exchange_id", "base_asset"], newest_quote_order())
