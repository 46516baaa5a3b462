"""Reports on trades: what coins cost, what they earn, what they may lose.

A holding's coins are the sum of its trades. Quantities are whole numbers of
hundred-millionths and are added up as decimals, so totals are exact for
holdings of any size. Money is rounded only in the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewise.functions.predicates import is_finite, usable
from quotewise.functions.timeutil import MICROS_PER_DAY, as_date, utc_date, utc_midnight
from quotewise.operators.ranges import cut_points, match_ranges, with_chunk
from quotewise.operators.sequence import attach_per_key, co_partitioned
from quotewise.plans.market_index import market_index
from quotewise.plans.portfolio import DEFAULT_AS_OF, DEFAULT_FROM, DEFAULT_TO, PAIR, carried_prices
from quotewise.sources.tables import read_assets, read_holdings, read_markets, read_trades

E8 = 100_000_000
#: Days whose losses are added up in one row.
SCENARIOS = 32


def with_stock(trades: DataFrame, every: int | None = None) -> DataFrame:
    """Trades (quantity 0 left out) with the holding's stock around them.

    Coins are never owed: a sale takes what is left, and later purchases do not
    fill the gap. So the stock is the running total minus its lowest point
    below zero so far. Added are ``stock``, the coins after the trade; ``bought``,
    all coins bought up to it; and ``uncovered``, what a sale found missing.

    A busy holding is cut by time. Each piece needs only the totals and the
    lowest point of those before it.
    """
    keys, place = ["holding_id"], ["holding_id", "_chunk"]
    rows = trades.where("quantity_e8 <> 0").withColumn("_q", F.col("quantity_e8").cast("decimal(19,0)"))
    rows = with_chunk(rows, cut_points(rows, keys, "traded_at", "trade_id", every), keys, "traded_at")
    order = Window.partitionBy(*place).orderBy("traded_at", "trade_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bought = F.greatest("_q", F.lit(0).cast("decimal(19,0)"))
    rows = rows.withColumn("_sum", F.sum("_q").over(so_far)).withColumn("_bought", F.sum(bought).over(so_far))
    rows = rows.withColumn("_low", F.min("_sum").over(so_far)).withColumn("_low_before", F.lag("_low").over(order))
    chunks = rows.groupBy(*place).agg(F.sum("_q").alias("_sum"), F.sum(bought).alias("_bought"), F.min("_sum").alias("_low"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,0)")
    carry = chunks.withColumn("_sum0", F.coalesce(F.sum("_sum").over(earlier), zero)).withColumn("_bought0", F.coalesce(F.sum("_bought").over(earlier), zero))
    carry = carry.withColumn("_low0", F.coalesce(F.min(F.col("_sum0") + F.col("_low")).over(earlier), zero))
    rows = rows.join(co_partitioned(carry.select(*place, "_sum0", "_bought0", "_low0"), place), place)
    low = F.least(zero, "_low0", F.col("_sum0") + F.col("_low"))
    low_before = F.least(zero, "_low0", F.col("_sum0") + F.col("_low_before"))
    return rows.select(
        *trades.columns, (F.col("_sum0") + F.col("_sum") - low).alias("stock"), (F.col("_bought0") + F.col("_bought")).alias("bought"),
        (low_before - low).alias("uncovered"),
    )


def realized_gains(trades: DataFrame, holdings: DataFrame, every: int | None = None) -> DataFrame:
    """Every sale matched to the oldest coins still held, first in, first out,
    with proceeds and cost; what no coins covered has no purchase.

    Coins are numbered in the order in which they were bought. Sales take them in
    the same order, so purchases and sales are two rows of adjoining ranges
    of coin numbers, and a match is where two ranges overlap.
    """
    stock = with_stock(trades, every)
    cols = ["holding_id", "trade_id", "price", "traded_at"]
    purchases = stock.where("quantity_e8 > 0").select(*cols, F.col("bought").alias("upto"))
    sold = stock.where("quantity_e8 < 0")
    sales = sold.where("-quantity_e8 > uncovered").select(*cols, (F.col("bought") - F.col("stock")).alias("upto"))
    matched = match_ranges(purchases, sales, ["holding_id"], "upto", every).select(
        "holding_id", F.col("right").alias("sale"), F.col("left").alias("purchase"), "amount"
    )
    missing = sold.where("uncovered > 0").select(
        "holding_id", F.struct(*cols, (F.col("bought") - F.col("stock")).alias("upto")).alias("sale"),
        F.lit(None).cast(matched.schema["purchase"].dataType).alias("purchase"), F.col("uncovered").alias("amount"),
    )
    both = attach_per_key(matched.unionByName(missing), holdings.select("holding_id", "customer_id"), ["holding_id"], "left")
    quantity = F.col("amount").cast("long")
    return both.select(
        F.col("sale.trade_id").alias("sale_id"), F.col("purchase.trade_id").alias("purchase_id"), "holding_id", "customer_id",
        F.col("sale.traded_at").alias("sold_at"), F.col("purchase.traded_at").alias("bought_at"), quantity.alias("quantity_e8"),
        (quantity / E8 * usable("sale.price")).alias("proceeds"), (quantity / E8 * usable("purchase.price")).alias("cost"),
    )


def open_positions(trades: DataFrame, holdings: DataFrame, markets: DataFrame, as_of=DEFAULT_AS_OF, every: int | None = None) -> DataFrame:
    """Coins left in every holding at the end of ``as_of``, their average cost,
    their value and the gain not yet realized.

    A sale scales the cost by the share of coins it leaves. A run of trades thus
    turns a cost ``c`` into ``keep * c + add``; runs are combined piece by piece.
    """
    day = as_date(as_of)
    stock = with_stock(trades.where(F.col("traded_at") < utc_midnight(day + dt.timedelta(days=1))), every)
    stock = with_chunk(stock, cut_points(stock, ["holding_id"], "traded_at", "trade_id", every), ["holding_id"], "traded_at")
    paid = F.when((F.col("quantity_e8") > 0) & is_finite("price"), F.col("quantity_e8") / E8 * F.col("price")).otherwise(0.0)
    left = F.col("stock").cast("double")
    keep = F.when(F.col("quantity_e8") > 0, 1.0).when(F.col("stock") == 0, 0.0).otherwise(left / (left - F.col("quantity_e8")))

    def run(order: list[str]) -> Column:
        start = F.struct(F.lit(1.0).alias("keep"), F.lit(0.0).alias("add"))
        steps = F.array_sort(F.collect_list(F.struct(*order, "keep", "add")))
        return F.aggregate(steps, start, lambda a, s: F.struct((a["keep"] * s["keep"]).alias("keep"), (a["add"] * s["keep"] + s["add"]).alias("add")))

    steps = stock.select("holding_id", "_chunk", "traded_at", "trade_id", "stock", keep.alias("keep"), paid.alias("add"))
    last = F.max_by("stock", F.struct("traded_at", "trade_id")).alias("stock")
    pieces = steps.groupBy("holding_id", "_chunk").agg(run(["traded_at", "trade_id"]).alias("run"), last)
    pieces = pieces.select("holding_id", "_chunk", "stock", "run.keep", "run.add")
    totals = pieces.groupBy("holding_id").agg(run(["_chunk"])["add"].alias("cost"), F.max_by("stock", "_chunk").cast("long").alias("coins_e8")).where("coins_e8 > 0")
    prices = carried_prices(markets, holdings, day, MICROS_PER_DAY, 1).select(F.col("exchange_id"), F.col("base_asset").alias("asset_id"), F.col("price").alias("quote"))
    held = attach_per_key(holdings.select("holding_id", "customer_id", "exchange_id", "asset_id").join(totals, "holding_id"), prices, ["exchange_id", "asset_id"], "left")
    value = F.col("coins_e8") / E8 * F.col("quote")
    return held.select(
        "holding_id", "customer_id", "exchange_id", "asset_id", "coins_e8", F.round("cost", 2).alias("cost"),
        F.round(value, 2).alias("value"), F.round(value - F.col("cost"), 2).alias("gain"),
    )


def _owned(trades: DataFrame, holdings: DataFrame) -> DataFrame:
    """Trades with the customer and pair of their holding; others drop out."""
    owner = holdings.select("holding_id", "customer_id", "exchange_id", F.col("asset_id").alias("base_asset"))
    return attach_per_key(trades, owner, ["holding_id"])


def _daily_coins(trades: DataFrame, holdings: DataFrame, first: dt.date, days: int, who: list[str]) -> DataFrame:
    """``coins`` at the end of each of ``days`` days (``bucket``, from the first trade
    on) and the money ``paid`` that day, by ``who``.

    Trades are summed by day before anything else, so a busy holding costs one row a day.
    """
    past = trades.where(F.col("traded_at") < utc_midnight(first + dt.timedelta(days=days)))
    bucket = F.greatest(F.lit(-1), F.datediff(utc_date("traded_at"), F.lit(first)))
    paid = F.when(bucket >= 0, F.col("quantity_e8") / E8 * usable("price"))
    moves = _owned(past, holdings).groupBy(*who, bucket.alias("bucket")).agg(
        F.sum(F.col("quantity_e8").cast("decimal(19,0)")).alias("moved"), F.coalesce(F.sum(paid), F.lit(0.0)).alias("paid")
    )
    listed = moves.groupBy(*who).agg(F.array_sort(F.collect_list(F.struct("bucket", "moved", "paid"))).alias("moves"))
    every_day = F.sequence(F.greatest(F.col("moves")[0]["bucket"], F.lit(0)), F.lit(days - 1))
    none = F.lit(0).cast("decimal(38,0)")
    return listed.select(*who, F.inline(F.transform(every_day, lambda d: F.struct(
        d.alias("bucket"),
        F.aggregate("moves", none, lambda a, m: F.when(m["bucket"] <= d, (a + m["moved"]).cast("decimal(38,0)")).otherwise(a)).alias("coins"),
        F.aggregate("moves", F.lit(0.0), lambda a, m: F.when(m["bucket"] == d, a + m["paid"]).otherwise(a)).alias("paid"),
    ))))


def customer_daily_profit(trades: DataFrame, holdings: DataFrame, markets: DataFrame, from_date=DEFAULT_FROM, to_date=DEFAULT_TO) -> DataFrame:
    """Value of every customer's coins at the end of each day, the money paid in
    that day (taken out, if negative), and the profit apart from it. Null
    customer ids form one customer."""
    first, days = as_date(from_date), (as_date(to_date) - as_date(from_date)).days + 1
    coins = _daily_coins(trades, holdings, first, days, ["customer_id", *PAIR])
    priced = attach_per_key(coins, carried_prices(markets, holdings, first, MICROS_PER_DAY, days), [*PAIR, "bucket"], "left")
    daily = priced.groupBy("customer_id", "bucket").agg(
        F.coalesce(F.sum(F.col("coins").cast("double") / E8 * F.col("price")), F.lit(0.0)).alias("value"), F.sum("paid").alias("net_paid")
    )
    before = F.coalesce(F.lag("value").over(Window.partitionBy("customer_id").orderBy("bucket")), F.lit(0.0))
    profit = F.when(F.col("bucket") > 0, F.col("value") - before - F.col("net_paid"))
    return daily.withColumn("profit", profit).select(
        "customer_id", F.date_add(F.lit(first), F.col("bucket")).alias("quote_date"), *[F.round(c, 2).alias(c) for c in ("value", "net_paid", "profit")]
    )


def customer_value_at_risk(
    trades: DataFrame, holdings: DataFrame, markets: DataFrame, from_date=DEFAULT_FROM, as_of=DEFAULT_AS_OF, share: float = 0.05
) -> DataFrame:
    """Value of every customer's coins, and the one-day loss that at most ``share``
    of the past days' price moves would have exceeded.

    Losses are a product of two sparse tables: coins by customer and pair, and
    price moves by pair and day. Days come in blocks of ``SCENARIOS`` columns,
    so a customer's pairs are multiplied and added up in one aggregate
    and only one row per customer and block is shuffled.
    """
    first, last = as_date(from_date), as_date(as_of)
    days = (last - first).days + 1
    past = trades.where(F.col("traded_at") < utc_midnight(last + dt.timedelta(days=1)))
    coins = _owned(past, holdings).groupBy("customer_id", *PAIR).agg(F.sum(F.col("quantity_e8").cast("decimal(19,0)")).cast("double").alias("coins"))
    prices = carried_prices(markets, holdings, first, MICROS_PER_DAY, days, is_finite("price") & (F.col("price") > 0))
    before = F.lag("price").over(Window.partitionBy(*PAIR).orderBy("bucket"))
    now = F.max(F.when(F.col("bucket") == days - 1, F.col("price"))).over(Window.partitionBy(*PAIR))
    falls = prices.select(*PAIR, "bucket", now.alias("now"), F.when(F.col("bucket") > 0, F.coalesce(1 - F.col("price") / before, F.lit(0.0))).alias("fall"))
    block = F.floor(F.col("bucket") / SCENARIOS)
    columns = [F.sum(F.when(F.col("bucket") % SCENARIOS == i, F.col("fall"))).alias(f"f{i}") for i in range(min(days, SCENARIOS))]
    moves = falls.groupBy(*PAIR, "now", block.alias("block")).agg(*columns)
    joined = attach_per_key(coins, moves, PAIR, "left").withColumn("block", F.coalesce("block", F.lit(0)))
    worth = F.col("coins") / E8 * F.col("now")
    losses = [F.sum(worth * F.col(f"f{i}")) for i in range(len(columns))]
    blocks = joined.groupBy("customer_id", "block").agg(F.sum(worth).alias("value"), F.array_compact(F.array(*losses)).alias("losses"))
    # A scenario without any priced coins loses nothing.
    scenarios = F.sort_array(F.flatten(F.collect_list("losses")), asc=False)
    exceeded = int(share * (days - 1) + 1e-9)
    found = blocks.groupBy("customer_id").agg(F.max(F.when(F.col("block") == 0, F.col("value"))).alias("value"), scenarios.alias("losses"))
    risk = F.coalesce(F.get("losses", F.lit(exceeded)), F.lit(0.0))
    return found.select(
        "customer_id", F.round(F.coalesce("value", F.lit(0.0)), 2).alias("value"), F.round(F.greatest(risk, F.lit(0.0)), 2).alias("value_at_risk")
    )


def customer_market_comparison(
    trades: DataFrame, holdings: DataFrame, markets: DataFrame, assets: DataFrame, from_date=DEFAULT_FROM, to_date=DEFAULT_TO
) -> DataFrame:
    """How much each customer's coins grew, and how much the market index grew on
    the same days. A day's growth compares the prices of the coins held when it
    began, so money paid in or taken out has no part in it."""
    first, days = as_date(from_date), (as_date(to_date) - as_date(from_date)).days + 1
    coins = _daily_coins(trades, holdings, first, days, ["holding_id", "customer_id", *PAIR]).where("coins > 0")
    prices = carried_prices(markets, holdings, first, MICROS_PER_DAY, days, is_finite("price") & (F.col("price") > 0))
    after = F.lead("price").over(Window.partitionBy(*PAIR).orderBy("bucket"))
    moves = prices.withColumn("after", after).where("price is not null and after is not null")
    held = attach_per_key(coins, moves, [*PAIR, "bucket"])
    amount = F.col("coins").cast("double")
    growth = held.groupBy("customer_id", "bucket").agg((F.sum(amount * F.col("after")) / F.sum(amount * F.col("price"))).alias("growth"))
    index = market_index(assets, from_date=from_date, to_date=to_date)
    order = Window.orderBy("index_date")  # one row per day
    market = index.select(
        F.datediff("index_date", F.lit(first)).alias("bucket"), (F.lead("index_value").over(order) / F.col("index_value")).alias("market")
    )
    return growth.join(F.broadcast(market), "bucket").groupBy("customer_id").agg(
        F.count("*").alias("n_days"), F.product("growth").alias("portfolio_growth"), F.product("market").alias("market_growth")
    )


# Jobs over a folder of stored tables, with the defaults above.


def realized_gains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return realized_gains(read_trades(spark, data_dir), read_holdings(spark, data_dir))


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_trades(spark, data_dir), read_holdings(spark, data_dir), read_markets(spark, data_dir)


def open_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_positions(*_tables(spark, data_dir))


def customer_daily_profit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_daily_profit(*_tables(spark, data_dir))


def customer_value_at_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_value_at_risk(*_tables(spark, data_dir))


def customer_market_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_market_comparison(*_tables(spark, data_dir), read_assets(spark, data_dir))
