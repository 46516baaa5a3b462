"""Customers' watchlists checked against the whole price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.predicates import is_number
from quotewise.operators.ranges import count_above
from quotewise.operators.sequence import attach_per_key
from quotewise.operators.snapshots import distinct_snapshots
from quotewise.sources.sinks import work_root
from quotewise.sources.tables import read_assets, read_watchlist


def _drop(change: str) -> Column:
    """Fall as a share of the earlier price; null unless the price fell."""
    return F.when(F.col(change) < 0, F.try_divide(-F.col(change), F.col("price") - F.col(change)))


#: What each rule compares with its threshold.
RULES = {"price_above": F.col, "drop_1h": _drop, "drop_24h": _drop}
_INPUT = {"price_above": "price", "drop_1h": "change_1h", "drop_24h": "change_24h"}


def watchlist_alerts(watchlist: DataFrame, assets: DataFrame, every: int | None = None) -> DataFrame:
    """One row per watchlist entry: how many snapshots met its rule since it was
    made (``n_alerts``), and the first of them.

    All entries of an asset are answered in one sweep over its snapshots, so a
    popular asset costs the sum of its followers and snapshots, not the
    product. Entries without a usable key, rule or threshold have no alerts.
    """
    work_root(assets.sparkSession)
    entries = watchlist.where(F.col("asset_id").isNotNull() & is_number("threshold") & F.col("rule").isin(*RULES))
    watched = entries.select("asset_id", "rule").distinct()
    quotes = distinct_snapshots(assets.where("updated_at is not null"), ["asset_id", "updated_at", "price", "change_1h", "change_24h"])
    measures = F.array(*[F.struct(F.lit(rule).alias("rule"), measure(_INPUT[rule]).alias("measure")) for rule, measure in RULES.items()])
    measured = quotes.where("asset_id is not null").select("snapshot_id", "asset_id", "updated_at", F.inline(measures)).where(is_number("measure"))
    rows = attach_per_key(measured, watched, ["asset_id", "rule"], "left_semi").checkpoint()
    met = count_above(rows, entries, ["asset_id", "rule"], "updated_at", "snapshot_id", "measure", "watch_id", "created_at", "threshold", every)
    # The price is looked up for the first snapshots only.
    prices = attach_per_key(quotes.select("snapshot_id", "price"), met.select(F.col("first_id").alias("snapshot_id")).distinct(), ["snapshot_id"], "left_semi")
    found = met.join(prices.withColumnRenamed("snapshot_id", "first_id"), "first_id", "left")
    return watchlist.select("watch_id", "customer_id").join(found, "watch_id", "left").select(
        "watch_id", "customer_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_alerts"),
        F.col("first_id").alias("first_snapshot_id"), "first_at", F.col("price").alias("first_price"),
    )


def watchlist_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlist_alerts(read_watchlist(spark, data_dir), read_assets(spark, data_dir))
