"""Approximate aggregates for the whole history: distinct counts by
HyperLogLog++, quantiles by Spark's percentile sketch, and volume totals
estimated from a hash sample of markets.

Each keeps a fixed-size sketch per group, so memory does not grow with the
number of rows in a group and partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.predicates import is_finite, usable
from quotewise.functions.timeutil import utc_date
from quotewise.operators.snapshots import distinct_snapshots, newest_row, newest_snapshot_order
from quotewise.sources.tables import read_assets, read_markets

# Relative standard deviation of the distinct-count sketch: 1% keeps the
# estimate within 5% with a wide margin (about five standard deviations).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# Resolution of the hash sample.
SAMPLE_BUCKETS = 10_000


def approx_distinct_markets_per_exchange(markets: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct symbols each exchange quoted per UTC date."""
    rows = markets.where(F.col("updated_at").isNotNull() & F.col("symbol").isNotNull())
    return rows.groupBy(utc_date("updated_at").alias("quote_date"), "exchange_id").agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("n_symbols_est")
    )


def approx_price_quantiles(assets: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of each asset's price per UTC date."""
    rows = distinct_snapshots(
        assets.where(F.col("asset_id").isNotNull() & F.col("updated_at").isNotNull() & is_finite("price")),
        ["asset_id", "updated_at", "price"],
    )
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("asset_id", utc_date("updated_at").alias("quote_date"))
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("asset_id", "quote_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def in_market_sample(fraction: float, seed: int = 0) -> F.Column:
    """Deterministic Bernoulli sample of markets by a hash of (exchange, symbol):
    a market is in or out for every snapshot, every rerun and every retry."""
    h = F.pmod(F.xxhash64(F.lit(seed), "exchange_id", "symbol"), F.lit(SAMPLE_BUCKETS))
    return h < F.lit(int(round(fraction * SAMPLE_BUCKETS)))


def sampled_volume_estimate(markets: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Estimated total 24 h volume per UTC date and exchange from a sample of markets.

    A market's daily volume is the ``volume_24h`` of its last snapshot that
    day, as in the exact volume share report. Markets are sampled with
    probability ``fraction``; the Horvitz-Thompson estimate divides the
    sampled sum by ``fraction`` and ``std_error`` is its estimated standard
    error under Bernoulli sampling. Every exchange and day has a row; where
    the sample holds no market, ``sampled_markets`` is 0 and the estimate and
    its error are null, not known.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    dated = markets.where(F.col("updated_at").isNotNull()).withColumn("quote_date", utc_date("updated_at"))
    rows = dated.where(in_market_sample(fraction, seed))
    last = newest_row(rows, ["exchange_id", "symbol", "quote_date"], newest_snapshot_order())
    v = usable("volume_24h")
    f = F.lit(float(fraction))
    sampled = last.groupBy("quote_date", "exchange_id").agg(
        F.count("*").alias("sampled_markets"),
        (F.sum(v) / f).alias("est_volume"),
        F.sqrt((F.lit(1.0) - f) / (f * f) * F.sum(v * v)).alias("std_error"),
    )
    # One row per exchange and day, combined before the shuffle.
    unsampled = dated.select("quote_date", "exchange_id").distinct().select(
        "quote_date", "exchange_id", F.lit(0).cast("long").alias("sampled_markets"),
        F.lit(None).cast("double").alias("est_volume"), F.lit(None).cast("double").alias("std_error"),
    )
    return sampled.unionByName(unsampled).groupBy("quote_date", "exchange_id").agg(
        *[F.max(c).alias(c) for c in ("sampled_markets", "est_volume", "std_error")]
    )


def approx_distinct_markets_per_exchange_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_markets_per_exchange(read_markets(spark, data_dir))


def approx_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_price_quantiles(read_assets(spark, data_dir))


def sampled_volume_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_volume_estimate(read_markets(spark, data_dir))
