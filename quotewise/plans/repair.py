"""Correcting what customers typed into their portfolios."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.operators.sequence import attach_per_key
from quotewise.sources.sinks import fresh_path
from quotewise.sources.tables import read_holdings, read_markets, read_table, read_trades, table_path

PAIR = ["exchange_id", "asset_id"]


def _plain(key: str) -> Column:
    """A key without the spaces around it and the difference between a-z and A-Z."""
    return F.translate(F.trim(key), string.ascii_lowercase, string.ascii_uppercase)


def match_pairs(typed: DataFrame, markets: DataFrame) -> DataFrame:
    """For each ``(exchange_id, asset_id)`` that was ``typed`` and means a market
    pair: that pair, as ``market_exchange`` and ``market_asset``, and the
    ``status`` ``valid`` (typed exactly so) or ``corrected``."""
    pairs = markets.select("exchange_id", F.col("base_asset").alias("asset_id")).dropna().distinct()
    exact = pairs.withColumn("exact", F.lit(True))
    plain = [_plain(c).alias(f"plain_{c}") for c in PAIR]
    similar = pairs.groupBy(*plain).agg(F.min(F.struct(*PAIR)).alias("similar"))
    found = typed.select(*PAIR).dropna().distinct().select("*", *plain).join(similar, [f"plain_{c}" for c in PAIR]).join(exact, PAIR, "left")
    return found.select(
        *PAIR,
        F.when(F.col("exact"), F.col("exchange_id")).otherwise(F.col("similar.exchange_id")).alias("market_exchange"),
        F.when(F.col("exact"), F.col("asset_id")).otherwise(F.col("similar.asset_id")).alias("market_asset"),
        F.when(F.col("exact"), "valid").otherwise("corrected").alias("status"),
    )


def repair_holdings(holdings: DataFrame, markets: DataFrame) -> DataFrame:
    """Holdings with the keys of the market pair they mean, a ``status``
    (``valid``, ``corrected`` or ``unknown``) and ``survivor_id``, the smallest id
    among a customer's entries for one pair.

    Unknown holdings keep their keys. They, and holdings without a customer,
    survive as they are.
    """
    repaired = attach_per_key(holdings, match_pairs(holdings, markets), PAIR, "left").select(
        "holding_id", "customer_id",
        F.coalesce("market_exchange", "exchange_id").alias("exchange_id"), F.coalesce("market_asset", "asset_id").alias("asset_id"),
        F.coalesce("status", F.lit("unknown")).alias("status"),
    )
    entry = ["customer_id", *PAIR]
    known = repaired.where("status <> 'unknown' and customer_id is not null")
    repeated = known.groupBy(*entry).agg(F.min("holding_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    # No unknown holding has the keys of a market pair, so none finds an entry here.
    return attach_per_key(repaired, repeated, entry, "left").select(
        *repaired.columns, F.coalesce("first_id", "holding_id").alias("survivor_id")
    )


def write_repaired(holdings: DataFrame, trades: DataFrame, markets: DataFrame, folder: str) -> DataFrame:
    """Write three tables to ``folder``, and return what became of every holding.

    ``holdings`` has the survivors that name a market pair, ``trades`` all trades
    under the holdings that survive, and ``quarantine`` the unknown holdings.
    """
    spark = holdings.sparkSession
    decided = repair_holdings(holdings, markets)
    decided.write.parquet(table_path(folder, "decisions"))
    decided = spark.read.schema(decided.schema).parquet(table_path(folder, "decisions"))
    unknown = F.col("status") == "unknown"
    decided.where(~unknown & (F.col("holding_id") == F.col("survivor_id"))).select(holdings.columns).write.parquet(table_path(folder, "holdings"))
    decided.where(unknown).select(holdings.columns).write.parquet(table_path(folder, "quarantine"))
    merged = decided.where("holding_id <> survivor_id").select("holding_id", "survivor_id")
    moved = attach_per_key(trades, merged, ["holding_id"], "left").withColumn("holding_id", F.coalesce("survivor_id", "holding_id"))
    moved.select(trades.columns).write.parquet(table_path(folder, "trades"))
    return decided


def repair_holdings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired tables to the session's work folder, and report on every
    holding, with the trades that now belong to it."""
    folder = fresh_path(spark, "repaired")
    decided = write_repaired(read_holdings(spark, data_dir), read_trades(spark, data_dir), read_markets(spark, data_dir), folder)
    counts = read_table(spark, folder, "trades").groupBy("holding_id").agg(F.count("*").alias("n_trades"))
    return decided.join(counts, "holding_id", "left").select(*decided.columns, F.coalesce("n_trades", F.lit(0)).alias("n_trades"))
