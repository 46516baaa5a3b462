"""Replaying a screen as a trading rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.predicates import drop_exceeds, is_finite
from quotewise.operators.sequence import asof_join, attach_per_key, number_rows
from quotewise.operators.snapshots import distinct_snapshots
from quotewise.sources.sinks import work_root
from quotewise.sources.tables import read_assets


def _backwards(micros: Column) -> Column:
    """Time that runs from late to early, so that the newest row up to a moment
    is the first one from it."""
    return F.timestamp_micros(-micros)


def follow(steps: DataFrame, starts: DataFrame) -> DataFrame:
    """Every ``id`` that is reached from ``starts`` by the steps ``(id, next)``.

    Each round doubles the length of the steps, so a chain of a million links
    takes twenty rounds, and no task has to walk along it.
    """
    work_root(steps.sparkSession)
    steps, reached = steps.where("next is not null").checkpoint(), starts.select("id").checkpoint()
    while not steps.isEmpty():
        ahead = steps.join(reached, "id", "left_semi").select(F.col("next").alias("id"))
        reached = reached.unionByName(ahead).distinct().checkpoint()
        # Many steps may lead to one place; the places ahead are one row each.
        onward = steps.select(F.col("id").alias("next"), F.col("next").alias("after"))
        steps = attach_per_key(steps, onward, ["next"]).select("id", F.col("after").alias("next")).checkpoint()
    return reached


def drop_buying_backtest(assets: DataFrame, ratio: float = 0.1, hold: dt.timedelta = dt.timedelta(hours=72)) -> DataFrame:
    """Each purchase of a rule that buys an asset when it fell by more than
    ``ratio`` in 24 hours, keeps it for ``hold``, and then waits for the next fall.

    For every fall, the sale that a purchase would lead to is known without
    knowing whether it is bought, and so is the next fall after that sale. The
    purchases are those falls that this chain reaches from an asset's first one.
    """
    if hold <= dt.timedelta(0):
        raise ValueError("hold must be above zero")
    priced = F.col("asset_id").isNotNull() & F.col("updated_at").isNotNull() & is_finite("price") & (F.col("price") > 0)
    rows = distinct_snapshots(assets.where(priced), ["asset_id", "updated_at", "price", "change_24h"])
    fell = is_finite("change_24h") & drop_exceeds("price", "change_24h", ratio)
    work_root(rows.sparkSession)
    rows = number_rows(rows.withColumn("fell", fell), ["asset_id"], [F.col("updated_at"), F.col("snapshot_id")], "updated_at", "place").checkpoint()
    # Places count as seconds here, which lets the join cut an asset's history into even pieces.
    place = F.col("place") * 1_000_000
    drops = rows.where("fell").select("asset_id", "snapshot_id", "updated_at", "price", "place")

    due = _backwards(F.unix_micros("updated_at") + hold // dt.timedelta(microseconds=1))
    later = rows.select("asset_id", "snapshot_id", "updated_at", "price", "place", _backwards(F.unix_micros("updated_at")).alias("time"), (-F.col("place")).alias("turn"))
    sold = asof_join(drops.withColumn("due", due), later, ["asset_id"], "due", "time", "turn", ["snapshot_id", "updated_at", "price", "place"], prefix="sold_")
    sold = sold.drop("due", "sold_time", "sold_turn").checkpoint()

    after = sold.where("sold_place is not null").select("asset_id", F.col("snapshot_id").alias("id"), _backwards((F.col("sold_place") + 1) * 1_000_000).alias("free"))
    falls = drops.select("asset_id", F.col("snapshot_id").alias("next"), _backwards(place).alias("time"))
    steps = asof_join(after, falls, ["asset_id"], "free", "time", "next", [], prefix="_")
    first = drops.groupBy("asset_id").agg(F.min_by("snapshot_id", "place").alias("id"))
    bought = follow(steps.select("id", F.col("_next").alias("next")), first)
    return sold.join(bought.withColumnRenamed("id", "snapshot_id"), "snapshot_id").select(
        F.col("snapshot_id").alias("bought_snapshot_id"), "asset_id", F.col("updated_at").alias("bought_at"), F.col("price").alias("bought_price"),
        "sold_snapshot_id", F.col("sold_updated_at").alias("sold_at"), "sold_price", (F.col("sold_price") / F.col("price") - 1).alias("ret"),
    )


def drop_buying_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_buying_backtest(read_assets(spark, data_dir))
