"""A market index of the most traded assets, and customers measured against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewise.functions.predicates import between_days, is_finite
from quotewise.functions.timeutil import as_date, utc_date
from quotewise.operators.snapshots import newest_row, newest_snapshot_order, top_k_per_group
from quotewise.plans.portfolio import DEFAULT_FROM, DEFAULT_TO
from quotewise.sources.tables import read_assets


def market_index(assets: DataFrame, k: int = 50, from_date=DEFAULT_FROM, to_date=DEFAULT_TO) -> DataFrame:
    """Daily index, 100 on ``from_date``. Each day it moves by the mean price change
    of its members, the ``k`` assets most traded on the day before, weighted by
    their volume then.

    The snapshots are read once, for one closing row per asset and day. A
    day's close meets the day before by a shift of the date, and the chain of
    products runs over one row per day.
    """
    first, last = as_date(from_date), as_date(to_date)
    rows = between_days(assets, first, last).where(F.col("asset_id").isNotNull() & is_finite("price") & (F.col("price") > 0))
    daily = rows.select("asset_id", "updated_at", "snapshot_id", "price", "volume_24h", utc_date("updated_at").alias("index_date"))
    closes = newest_row(daily, ["asset_id", "index_date"], newest_snapshot_order())
    before = closes.where(is_finite("volume_24h") & (F.col("volume_24h") > 0)).select(
        "asset_id", F.date_add("index_date", 1).alias("index_date"), F.col("price").alias("before"), F.col("volume_24h").alias("weight")
    )
    candidates = closes.select("asset_id", "index_date", "price").join(before, ["asset_id", "index_date"])
    members = top_k_per_group(candidates, ["index_date"], [F.col("weight").desc(), F.col("asset_id").asc()], k)
    moves = members.groupBy("index_date").agg(
        (F.sum(F.col("weight") * F.col("price") / F.col("before")) / F.sum("weight")).alias("move"), F.count("*").alias("n_members")
    )
    days = assets.sparkSession.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("index_date"))
    so_far = Window.orderBy("index_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    move = F.coalesce("move", F.lit(1.0))
    return days.join(moves, "index_date", "left").select(
        "index_date", (100 * F.product(move).over(so_far)).alias("index_value"), F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members")
    )


def market_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_index(read_assets(spark, data_dir))
