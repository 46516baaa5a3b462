"""Loops of trades on one exchange that may end with more money than they began with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.predicates import is_finite
from quotewise.functions.timeutil import utc_hour
from quotewise.plans.maintenance import newest_per_key
from quotewise.sources.tables import read_markets


def currency_loop_arbitrage(markets: DataFrame) -> DataFrame:
    """For each exchange, hour and pair of currencies, the loop that returns the
    most: buy a coin with ``currency_a``, sell it for ``currency_b``, and come
    back through a coin in the same way. Purchases pay the ask, sales get the bid.

    The two halves of a loop do not depend on each other. So the best coin is
    found for each direction alone, and loops are never listed coin by coin.
    """
    hour = ["exchange_id", "hour_start"]
    named = F.col("exchange_id").isNotNull() & F.col("base_asset").isNotNull() & F.col("quote_asset").isNotNull()
    priced = is_finite("price") & (F.col("price") > 0) & is_finite("price_unconverted") & (F.col("price_unconverted") > 0)
    rows = markets.where(named & priced & F.col("updated_at").isNotNull() & (F.col("spread") >= 0) & (F.col("spread") < F.col("price")))
    market = [*hour, "base_asset", "quote_asset"]
    newest = newest_per_key(
        rows.withColumn("hour_start", utc_hour("updated_at")), market,
        [*market, "updated_at", "snapshot_id", "price_unconverted", "price", "spread"],
    )
    half = F.col("spread") / F.col("price") / 2
    bought = newest.select(*hour, "base_asset", F.col("quote_asset").alias("paid"), (F.col("price_unconverted") * (1 + half)).alias("ask"))
    sold = newest.select(*hour, "base_asset", F.col("quote_asset").alias("got"), (F.col("price_unconverted") * (1 - half)).alias("bid"))
    rate = F.struct((-F.col("bid") / F.col("ask")).alias("loss"), "base_asset")  # the smallest is the best
    best = bought.join(sold, [*hour, "base_asset"]).where("paid <> got").groupBy(*hour, "paid", "got").agg(F.min(rate).alias("best"))
    pair = [*hour, "currency_a", "currency_b"]
    out = best.where("paid < got").toDF(*pair, "out")
    back = best.where("paid > got").select(*hour, F.col("got").alias("currency_a"), F.col("paid").alias("currency_b"), F.col("best").alias("back"))
    return out.join(back, pair).select(
        *pair, F.col("out.base_asset").alias("asset_out"), F.col("back.base_asset").alias("asset_back"),
        (F.col("out.loss") * F.col("back.loss")).alias("amount_back"),
    )


def currency_loop_arbitrage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return currency_loop_arbitrage(read_markets(spark, data_dir))
