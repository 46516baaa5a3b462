"""From stored feed pages to a daily digest, in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.predicates import is_finite
from quotewise.functions.timeutil import utc_date
from quotewise.operators.sequence import attach_per_key
from quotewise.operators.snapshots import newest_row
from quotewise.plans import ingest
from quotewise.plans.portfolio import PAIR, held_pair_counts, markets_of_held_pairs
from quotewise.sources import loads, sinks
from quotewise.sources.pages import ASSET_FEED, MARKET_FEED, FeedKind
from quotewise.sources.tables import read_asset_pages, read_holdings, read_market_pages


def _crawls(pages: DataFrame, target: str) -> DataFrame:
    """Every crawl with its date (of its earliest clock) and whether it is loaded."""
    dates = pages.groupBy("run_id").agg(utc_date(F.min("run_ts")).alias("digest_date"))
    log = loads.crawl_log(pages.sparkSession, target)
    return dates.join(log.select("run_id", F.col("reason").isNull().alias("loaded")), "run_id")


def daily_digest_from_pages(asset_pages: DataFrame, market_pages: DataFrame, holdings: DataFrame, asset_table: str, market_table: str) -> DataFrame:
    """Load both feeds into their tables, then report per date: crawls loaded and
    failed, the asset that fell most in 24 hours, the one with the widest
    price range, and the value of all holdings at the day's newest prices."""
    spark = holdings.sparkSession

    def load(pages: DataFrame, kind: FeedKind, target: str) -> tuple[DataFrame, DataFrame]:
        ingest.run_ingest(pages, kind, target)
        crawls = _crawls(pages, target).checkpoint()  # one row per crawl
        return crawls, attach_per_key(ingest.read_ingested(spark, target, kind), crawls.select("run_id", "digest_date"), ["run_id"])

    asset_crawls, assets = load(asset_pages, ASSET_FEED, asset_table)
    market_crawls, markets = load(market_pages, MARKET_FEED, market_table)

    both = asset_crawls.withColumn("feed", F.lit("assets")).unionByName(market_crawls.withColumn("feed", F.lit("markets")))
    counts = both.groupBy("digest_date").agg(
        F.count(F.when(F.expr("loaded and feed = 'assets'"), 1)).alias("asset_crawls"),
        F.count(F.when(F.expr("loaded and feed = 'markets'"), 1)).alias("market_crawls"),
        F.count(F.when(~F.col("loaded"), 1)).alias("failed_crawls"),
    )
    price, change = F.when(is_finite("price"), F.col("price")), F.when(is_finite("change_24h") & (F.col("change_24h") < 0), F.col("change_24h"))
    each = assets.where("asset_id is not null").groupBy("digest_date", "asset_id").agg(
        F.min(change).alias("change"), (F.max(price) - F.min(price)).alias("gap")
    )
    moves = each.groupBy("digest_date").agg(
        F.min(F.when(F.col("change").isNotNull(), F.struct("change", "asset_id"))).alias("fall"),
        F.min(F.when(F.col("gap").isNotNull(), F.struct((-F.col("gap")).alias("less"), "asset_id"))).alias("range"),
    )
    newest = [F.col("updated_at").desc(), F.col("symbol").asc_nulls_last(), F.col("price").desc()]
    quotes = newest_row(markets_of_held_pairs(markets.where(is_finite("price")), holdings), ["digest_date", *PAIR], newest)
    values = attach_per_key(quotes.select("digest_date", *PAIR, "price"), held_pair_counts(holdings), PAIR).groupBy("digest_date").agg(
        F.sum(F.col("price") * F.col("n_held")).alias("value")
    )
    return counts.join(moves, "digest_date", "left").join(values, "digest_date", "left").select(
        *counts.columns, F.col("fall.asset_id").alias("decliner_id"), F.col("fall.change").alias("decliner_change"),
        F.col("range.asset_id").alias("widest_id"), F.abs("range.less").alias("price_gap"), F.coalesce("value", F.lit(0.0)).alias("portfolio_value"),
    )


def daily_digest_from_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the digest over all stored pages, with new tables in the session's work folder."""
    return daily_digest_from_pages(
        read_asset_pages(spark, data_dir), read_market_pages(spark, data_dir), read_holdings(spark, data_dir),
        sinks.fresh_path(spark, "assets"), sinks.fresh_path(spark, "markets"),
    )
