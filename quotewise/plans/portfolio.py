"""Portfolio reports: holdings priced from the stored market snapshots.

A holding names a *pair*: ``holdings.exchange_id = markets.exchange_id`` and
``holdings.asset_id = markets.base_asset``, exact text, any quote currency.
Null keys match nothing. No quantity exists, so a portfolio's value is the
sum of its holdings' unit prices and a repeated holding counts again.

Scale notes. Holdings are a dimension table; markets are the fact table.
Reports first cut markets down to held pairs with a semi join (Spark sizes
the holdings side at run time and broadcasts it only when it is small), and
sums are pre-aggregated per pair before they meet the holdings, so a market
row is never multiplied by the number of holders before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewise.functions.predicates import between_days, is_number, since_day_start, usable
from quotewise.functions.timeutil import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    as_date,
    utc_date,
    utc_midnight,
    utc_minute,
)
from quotewise.operators.sequence import attach_per_key
from quotewise.operators.snapshots import (
    distinct_snapshots,
    latest_per_pair,
    newest_quote_order,
    newest_row,
    top_k,
)
from quotewise.sources.tables import read_holdings, read_markets

DEFAULT_AS_OF = dt.date(2024, 1, 30)
DEFAULT_FROM = dt.date(2024, 1, 1)
DEFAULT_TO = dt.date(2024, 1, 30)

PAIR = ["exchange_id", "base_asset"]


def held_pairs(holdings: DataFrame) -> DataFrame:
    """Holdings as market pairs: ``(exchange_id, base_asset)``, null keys removed."""
    return holdings.where(F.col("exchange_id").isNotNull() & F.col("asset_id").isNotNull()).withColumnRenamed(
        "asset_id", "base_asset"
    )


def held_pair_counts(holdings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """How many holding rows name each pair (optionally per ``by`` columns)."""
    return held_pairs(holdings).groupBy(*(by or []), *PAIR).agg(F.count("*").alias("n_held"))


def markets_of_held_pairs(markets: DataFrame, holdings: DataFrame) -> DataFrame:
    """Market rows whose pair some holding names: a semi join to the held
    pairs, broadcast after a size check (salted beyond it), so a popular
    pair's market rows are never gathered in one task."""
    pairs = held_pairs(holdings).select(*PAIR).distinct()
    return attach_per_key(markets, pairs, PAIR, "left_semi")


def quoted_holdings(markets: DataFrame, holdings: DataFrame) -> DataFrame:
    """Every holding with its pair's newest quote; unmatched holdings drop out.
    The quotes, one per pair, go to the holdings, so that a pair which very
    many customers hold does not gather them in one task."""
    quotes = latest_per_pair(markets_of_held_pairs(markets, holdings))
    return attach_per_key(held_pairs(holdings), quotes, PAIR)


def holdings_latest_quote(markets: DataFrame, holdings: DataFrame) -> DataFrame:
    """Each holding with the newest quote of its pair over the whole table."""
    return quoted_holdings(markets, holdings).select(
        "holding_id",
        "exchange_id",
        F.col("base_asset").alias("asset_id"),
        "snapshot_id",
        "symbol",
        "price",
        "change_24h",
        "updated_at",
    )


def _share(price: Column, total: Column) -> Column:
    """``price / total``; null for a zero or null total. The total appears
    once, so a scalar subquery behind it is evaluated once."""
    return F.try_divide(price, total)


def share_of_total(df: DataFrame, value: str, out: str = "share") -> DataFrame:
    """Each row's fraction of the column total, as a pie chart draws it.

    The total is a one-row aggregate used as a scalar subquery: computed
    once and inlined, with no join and no unpartitioned window.
    """
    total = df.agg(F.sum(value)).scalar()
    return df.withColumn(out, _share(F.col(value), total))


def sum_price_by_run(matches: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``sum_price`` per run label (and ``by`` columns) over pre-aggregated
    pair sums weighted by the number of holdings naming the pair."""
    return matches.groupBy(*(by or []), "hour_minute").agg(
        F.sum(F.col("pair_sum") * F.col("n_held")).alias("sum_price")
    )


def order_by_run(df: DataFrame) -> DataFrame:
    """Full ascending sort on the zero-padded run label."""
    return df.orderBy("hour_minute")


def top_mover(quotes: DataFrame, direction: str) -> DataFrame:
    """The quoted holding with the greatest positive (``gainer``) or the
    smallest negative (``loser``) ``change_24h``; null and NaN never win,
    ties go to the smallest ``holding_id``. At most one row."""
    change = F.col("change_24h")
    gainer = direction == "gainer"
    moved = quotes.where(is_number(change) & ((change > 0) if gainer else (change < 0)))
    return top_k(moved, [change.desc() if gainer else change.asc(), F.col("holding_id").asc()], 1)


def series_for_winner(markets: DataFrame, winner: DataFrame) -> DataFrame:
    """Market rows of the winning pair, by a semi join to the (at most
    one-row, so broadcast) winner."""
    return markets.join(F.broadcast(winner.select(*PAIR)), PAIR, "left_semi")


def portfolio_allocation(markets: DataFrame, holdings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One slice per quoted holding, sized by its pair's newest price since
    ``as_of``, with its share of the whole portfolio."""
    slices = quoted_holdings(since_day_start(markets, as_of), holdings).select(
        "holding_id", F.concat_ws(" ", "exchange_id", "base_asset").alias("label"), "price"
    )
    return share_of_total(slices, "price")


def portfolio_value_series(markets: DataFrame, holdings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sum of held pairs' prices per run label since ``as_of``, in label order."""
    day = distinct_snapshots(
        markets_of_held_pairs(since_day_start(markets, as_of), holdings), [*PAIR, "hour_minute", "price"]
    )
    per_pair = day.groupBy(*PAIR, "hour_minute").agg(F.sum(usable("price")).alias("pair_sum"))
    weighted = per_pair.join(held_pair_counts(holdings), PAIR, "inner")
    return order_by_run(sum_price_by_run(weighted))


def _mover_series(markets: DataFrame, holdings: DataFrame, as_of, gainer: bool) -> DataFrame:
    day = since_day_start(markets, as_of)
    quoted = quoted_holdings(day, holdings).select("holding_id", *PAIR, "change_24h")
    winner = top_mover(quoted, "gainer" if gainer else "loser")
    series = distinct_snapshots(series_for_winner(day, winner), [*PAIR, "updated_at", "price", "hour_minute"])
    return series.select(
        "snapshot_id",
        "exchange_id",
        "base_asset",
        utc_minute("updated_at").alias("updated_at_modified"),
        "price",
        "hour_minute",
    ).orderBy("updated_at_modified", "hour_minute", "snapshot_id")


def portfolio_top_gainer_series(markets: DataFrame, holdings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The day's price series of the held pair whose newest 24 h change is highest and positive."""
    return _mover_series(markets, holdings, as_of, gainer=True)


def portfolio_top_loser_series(markets: DataFrame, holdings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The day's price series of the held pair whose newest 24 h change is lowest and negative."""
    return _mover_series(markets, holdings, as_of, gainer=False)


def holdings_history(markets: DataFrame, holdings: DataFrame) -> DataFrame:
    """Every holding paired with every stored snapshot of its pair."""
    history = distinct_snapshots(
        markets_of_held_pairs(markets, holdings), [*PAIR, "quote_asset", "price", "updated_at", "hour_minute"]
    )
    holders = held_pairs(holdings).select("holding_id", *PAIR)
    return attach_per_key(history, holders, PAIR).select(
        "holding_id",
        "snapshot_id",
        "exchange_id",
        "base_asset",
        "quote_asset",
        "price",
        "updated_at",
        "hour_minute",
    )


def _loose(key: str) -> Column:
    """A key in upper case, without white space of any kind around it."""
    return F.upper(F.regexp_replace(key, r"^\s+|\s+$", ""))


def holdings_unmatched(markets: DataFrame, holdings: DataFrame) -> DataFrame:
    """Holdings that no market row matches, with the likely reason.

    ``null_key`` when a key is null, ``case_or_space`` when the pair matches
    after trimming and upper-casing both sides, else ``no_market``.
    """
    exact = markets.select(*PAIR).where(F.col("exchange_id").isNotNull() & F.col("base_asset").isNotNull()).distinct()
    loose = exact.select(
        _loose("exchange_id").alias("_ex"), _loose("base_asset").alias("_base")
    ).distinct()
    h = holdings.withColumn("_ex", _loose("exchange_id")).withColumn("_base", _loose("asset_id"))
    keyed = h.where(F.col("exchange_id").isNotNull() & F.col("asset_id").isNotNull())
    matched = attach_per_key(keyed, exact.select("exchange_id", F.col("base_asset").alias("asset_id"), F.lit(True).alias("_exact")), ["exchange_id", "asset_id"], "left")
    near = attach_per_key(matched.where("_exact is null"), loose.withColumn("_near", F.lit(True)), ["_ex", "_base"], "left")
    found = near.withColumn("reason", F.when(F.col("_near"), "case_or_space").otherwise("no_market"))
    nulls = h.where(F.col("exchange_id").isNull() | F.col("asset_id").isNull()).withColumn(
        "reason", F.lit("null_key")
    )
    cols = ["holding_id", "customer_id", "exchange_id", "asset_id", "reason"]
    return found.select(cols).unionByName(nulls.select(cols))


def customer_portfolio_allocation(markets: DataFrame, holdings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The allocation report for every customer at once; null customer ids
    form one more portfolio."""
    slices = quoted_holdings(since_day_start(markets, as_of), holdings).select(
        "customer_id",
        "holding_id",
        F.concat_ws(" ", "exchange_id", "base_asset").alias("label"),
        "price",
    )
    # Customer ids may be null (one more portfolio): join on a non-null
    # surrogate (is-null flag, id) so the size-checked join can be used.
    key = F.struct(F.col("customer_id").isNull().alias("n"), F.coalesce(F.col("customer_id"), F.lit(0)).alias("id"))
    keyed = slices.withColumn("_customer", key)
    totals = keyed.groupBy("_customer").agg(F.sum("price").alias("_total"))
    joined = attach_per_key(keyed, totals, ["_customer"])
    return joined.select(
        "customer_id", "holding_id", "label", "price", _share(F.col("price"), F.col("_total")).alias("share")
    )


def customer_portfolio_value_series(markets: DataFrame, holdings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The value-by-run-label report for every customer at once.

    Market rows are summed per pair and label before they meet the holdings,
    so a popular pair is not copied once per holder before the shuffle.
    """
    day = distinct_snapshots(
        markets_of_held_pairs(since_day_start(markets, as_of), holdings), [*PAIR, "hour_minute", "price"]
    )
    per_pair = day.groupBy(*PAIR, "hour_minute").agg(F.sum(usable("price")).alias("pair_sum"))
    # Holders meet all labels of their pair as one row.
    labels = per_pair.groupBy(*PAIR).agg(F.collect_list(F.struct("hour_minute", "pair_sum")).alias("labels"))
    held = attach_per_key(held_pair_counts(holdings, ["customer_id"]), labels, PAIR)
    weighted = held.select("customer_id", "n_held", F.inline("labels"))
    return sum_price_by_run(weighted, ["customer_id"])


def customer_top_movers(markets: DataFrame, holdings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, the held pair with the best and the one with the worst
    newest 24 h change (strictly above and below zero)."""
    quoted = quoted_holdings(since_day_start(markets, as_of), holdings)
    change = F.col("change_24h")
    cols = ["customer_id", "direction", "holding_id", "exchange_id", "base_asset", "change_24h", "price"]
    out = []
    for direction, cond, order in (("gainer", change > 0, change.desc()), ("loser", change < 0, change.asc())):
        cand = quoted.where(is_number(change) & cond)
        best = newest_row(cand, ["customer_id"], [order, F.col("holding_id").asc()])
        out.append(best.withColumn("direction", F.lit(direction)).select(cols))
    return out[0].unionByName(out[1])


def portfolio_value_by_day_label(
    markets: DataFrame, holdings: DataFrame, from_date=DEFAULT_FROM, to_date=DEFAULT_TO
) -> DataFrame:
    """Portfolio value per UTC date and run label, so equal labels of
    different days stay apart; ``n_quotes`` counts matches, priced or not."""
    rows = between_days(markets, from_date, to_date)
    day = distinct_snapshots(
        markets_of_held_pairs(rows, holdings), [*PAIR, "updated_at", "hour_minute", "price"]
    ).withColumn("quote_date", utc_date("updated_at"))
    per_pair = day.groupBy(*PAIR, "quote_date", "hour_minute").agg(
        F.sum(usable("price")).alias("pair_sum"), F.count("*").alias("pair_n")
    )
    weighted = per_pair.join(held_pair_counts(holdings), PAIR, "inner")
    return weighted.groupBy("quote_date", "hour_minute").agg(
        F.sum(F.col("pair_sum") * F.col("n_held")).alias("sum_price"),
        F.sum(F.col("pair_n") * F.col("n_held")).alias("n_quotes"),
    )


def carried_prices(
    markets: DataFrame, holdings: DataFrame, start, step_micros: int, steps: int, priced: Column | None = None
) -> DataFrame:
    """Price of each held pair at the end of each of ``steps`` periods
    (``bucket`` 0 to ``steps - 1``), from rows whose price is ``priced`` (by
    default, any number); null before the pair's first quote.

    Rows are bucketed by period (bucket -1 holds everything before the first
    period). The newest row of each (pair, bucket) is chosen with a partial
    group limit, then a dense grid per pair carries the last known price
    forward. The grid has ``steps + 1`` rows per pair whatever the row count.
    """
    start_micros = F.unix_micros(utc_midnight(start))
    end = F.timestamp_micros(start_micros + F.lit(step_micros * steps))
    rows = markets_of_held_pairs(markets, holdings).where(
        F.col("updated_at").isNotNull() & (is_number("price") if priced is None else priced) & (F.col("updated_at") < end)
    )
    bucket = F.greatest(
        F.lit(-1), F.floor((F.unix_micros("updated_at") - start_micros) / F.lit(step_micros))
    ).cast("int")
    best = newest_row(rows.withColumn("bucket", bucket), [*PAIR, "bucket"], newest_quote_order()).select(
        *PAIR, "bucket", "price"
    )
    grid = (
        held_pairs(holdings)
        .select(*PAIR)
        .distinct()
        .withColumn("bucket", F.explode(F.sequence(F.lit(-1), F.lit(steps - 1))))
    )
    dense = grid.join(best, [*PAIR, "bucket"], "left")
    w = Window.partitionBy(*PAIR).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dense.withColumn("price", F.last("price", ignorenulls=True).over(w)).where(F.col("bucket") >= 0)


def _carried_quotes(
    markets: DataFrame, holdings: DataFrame, start, step_micros: int, steps: int, by: list[str] | None = None
) -> DataFrame:
    """:func:`carried_prices` with ``n_held``, the holdings naming the pair (per ``by``)."""
    filled = carried_prices(markets, holdings, start, step_micros, steps)
    periods = filled.groupBy(*PAIR).agg(F.collect_list(F.struct("bucket", "price")).alias("periods"))
    held = attach_per_key(held_pair_counts(holdings, by), periods, PAIR)
    return held.select(*(by or []), *PAIR, "n_held", F.inline("periods"))


def portfolio_value_carried_forward(markets: DataFrame, holdings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hourly value on the 24 UTC hours of ``as_of``: each holding priced by
    its pair's newest quote before the hour ends, from earlier days too."""
    day = as_date(as_of)
    priced = _carried_quotes(markets, holdings, day, MICROS_PER_HOUR, 24)
    per_hour = priced.groupBy("bucket").agg(
        F.sum(F.col("price") * F.col("n_held")).alias("value"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("n_held")).otherwise(0)).alias("priced_holdings"),
    )
    hours = markets.sparkSession.range(24).select(F.col("id").cast("int").alias("bucket"))
    start = F.unix_micros(utc_midnight(day))
    return (
        hours.join(per_hour, "bucket", "left")
        .select(
            F.timestamp_micros(start + F.col("bucket") * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
            F.coalesce("value", F.lit(0.0)).alias("value"),
            F.coalesce("priced_holdings", F.lit(0)).cast("long").alias("priced_holdings"),
        )
        .orderBy("hour_start")
    )


def portfolio_daily_change(
    markets: DataFrame, holdings: DataFrame, from_date=DEFAULT_FROM, to_date=DEFAULT_TO
) -> DataFrame:
    """End-of-day value for each date in the range and its change from the day before."""
    first, last = as_date(from_date), as_date(to_date)
    days = (last - first).days + 1
    priced = _carried_quotes(markets, holdings, first, MICROS_PER_DAY, days)
    per_day = priced.groupBy("bucket").agg(
        F.sum(F.col("price") * F.col("n_held")).alias("eod_value"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("n_held")).otherwise(0)).alias("priced_holdings"),
    )
    grid = markets.sparkSession.range(days).select(F.col("id").cast("int").alias("bucket"))
    daily = grid.join(per_day, "bucket", "left").select(
        F.date_add(F.lit(first), F.col("bucket")).alias("quote_date"),
        F.coalesce("eod_value", F.lit(0.0)).alias("eod_value"),
        F.coalesce("priced_holdings", F.lit(0)).cast("long").alias("priced_holdings"),
    )
    # One row per date: the unpartitioned window sees only the date range.
    w = Window.orderBy("quote_date")
    return daily.withColumn("change", F.col("eod_value") - F.lag("eod_value").over(w)).orderBy("quote_date")


def customer_portfolio_daily_change(
    markets: DataFrame, holdings: DataFrame, from_date=DEFAULT_FROM, to_date=DEFAULT_TO
) -> DataFrame:
    """End-of-day value of every customer's portfolio for each date in the
    range and its change from the day before; null customer ids form one
    more portfolio. A customer with nothing priced on a date has value 0."""
    first, last = as_date(from_date), as_date(to_date)
    days = (last - first).days + 1
    priced = _carried_quotes(markets, holdings, first, MICROS_PER_DAY, days, ["customer_id"])
    per_day = priced.groupBy("customer_id", "bucket").agg(
        F.sum(F.col("price") * F.col("n_held")).alias("eod_value"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("n_held")).otherwise(0)).alias("priced_holdings"),
    )
    # One row per customer and date: customers times the date range.
    grid = (
        holdings.select("customer_id")
        .distinct()
        .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    )
    daily = grid.join(per_day, grid["customer_id"].eqNullSafe(per_day["customer_id"]) & (grid["bucket"] == per_day["bucket"]), "left").select(
        grid["customer_id"],
        F.date_add(F.lit(first), grid["bucket"]).alias("quote_date"),
        F.coalesce(per_day["eod_value"], F.lit(0.0)).alias("eod_value"),
        F.coalesce(per_day["priced_holdings"], F.lit(0)).cast("long").alias("priced_holdings"),
    )
    # A customer's dates: the window sees the date range, not the market rows.
    w = Window.partitionBy("customer_id").orderBy("quote_date")
    return daily.withColumn("change", F.col("eod_value") - F.lag("eod_value").over(w))


# Jobs over a folder of stored tables, with the defaults above.


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_markets(spark, data_dir), read_holdings(spark, data_dir)


def portfolio_allocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_allocation(*_tables(spark, data_dir))


def portfolio_value_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_value_series(*_tables(spark, data_dir))


def portfolio_top_gainer_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_top_gainer_series(*_tables(spark, data_dir))


def portfolio_top_loser_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_top_loser_series(*_tables(spark, data_dir))


def holdings_latest_quote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings_latest_quote(*_tables(spark, data_dir))


def holdings_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings_history(*_tables(spark, data_dir))


def holdings_unmatched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings_unmatched(*_tables(spark, data_dir))


def customer_portfolio_allocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_portfolio_allocation(*_tables(spark, data_dir))


def customer_portfolio_value_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_portfolio_value_series(*_tables(spark, data_dir))


def customer_top_movers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_top_movers(*_tables(spark, data_dir))


def portfolio_value_by_day_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_value_by_day_label(*_tables(spark, data_dir))


def portfolio_value_carried_forward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_value_carried_forward(*_tables(spark, data_dir))


def portfolio_daily_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_daily_change(*_tables(spark, data_dir))


def customer_portfolio_daily_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_portfolio_daily_change(*_tables(spark, data_dir))
