"""Asset screens over the stored asset snapshots.

Every screen starts from the day filter: rows stamped at or after ``as_of``
00:00 UTC, later days included (a lower bound, not a 24-hour window). Screens
that report "the newest snapshot" choose it per asset first and only then
test values, so an old drop never shows up once a newer quote exists.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.predicates import (
    decliners,
    drop_exceeds,
    in_watchlist,
    is_number,
    price_above,
    project_quotes,
    since_day_start,
    usable,
    with_prior_price,
)
from quotewise.functions.timeutil import utc_second
from quotewise.operators.sequence import attach_per_key
from quotewise.operators.snapshots import (
    distinct_snapshots,
    latest_per_asset,
    newest_row,
    newest_rows,
    ranked_top_k,
    top_k,
)
from quotewise.sources.tables import read_assets, read_holdings

DEFAULT_AS_OF = dt.date(2024, 1, 30)


def assets_above_price(assets: DataFrame, as_of=DEFAULT_AS_OF, amount: float = 50000.0) -> DataFrame:
    """Newest snapshots of each asset since ``as_of`` priced strictly above ``amount``."""
    latest = newest_rows(since_day_start(assets, as_of), ["asset_id"])
    return price_above(latest, amount).dropDuplicates(["asset_id", "snapshot_id"]).select(
        "snapshot_id", "asset_id", "change_1h", "change_24h", "price", "updated_at"
    )


def _newest_drops(assets: DataFrame, as_of, ratio: float, horizon: str) -> DataFrame:
    change = f"change_{horizon}"
    latest = newest_rows(since_day_start(assets, as_of), ["asset_id"])
    dropped = latest.where(drop_exceeds("price", change, ratio)).dropDuplicates(["asset_id", "snapshot_id"])
    return project_quotes(
        with_prior_price(dropped, horizon),
        ["snapshot_id", "asset_id", change, "price", "updated_at", f"price_{horizon}_ago"],
    )


def assets_drop_1h(assets: DataFrame, as_of=DEFAULT_AS_OF, ratio: float = 0.1) -> DataFrame:
    """Newest snapshots that fell by more than ``ratio`` of the price an hour earlier."""
    return _newest_drops(assets, as_of, ratio, "1h")


def assets_drop_24h(assets: DataFrame, as_of=DEFAULT_AS_OF, ratio: float = 0.1) -> DataFrame:
    """Newest snapshots that fell by more than ``ratio`` of the price 24 hours earlier."""
    return _newest_drops(assets, as_of, ratio, "24h")


def worst_decliner_24h(assets: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The one snapshot of the day with the most negative ``change_24h``.

    Every row of the day competes, not only the newest per asset. Ties go to
    the smallest asset id, then the earliest time.
    """
    day = decliners(since_day_start(assets, as_of), "change_24h")
    order = [F.col("change_24h").asc(), F.col("asset_id").asc_nulls_last(), F.col("updated_at").asc()]
    return top_k(day.select("asset_id", "updated_at", "change_24h"), order, 1)


def price_range_by_asset(assets: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lowest and highest price of every asset since ``as_of`` and their gap.

    Only extremes matter, so copies and superseded rows need no removal and
    the aggregate runs partial before the shuffle.
    """
    day = since_day_start(assets, as_of)
    price = usable("price")
    return (
        day.groupBy("asset_id")
        .agg(F.min(price).alias("min_price"), F.max(price).alias("max_price"))
        .withColumn("diff_price", F.col("max_price") - F.col("min_price"))
    )


def widest_price_range(assets: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The asset whose high and low since ``as_of`` lie furthest apart."""
    ranges = price_range_by_asset(assets, as_of).where(F.col("diff_price").isNotNull())
    order = [F.col("diff_price").desc(), F.col("asset_id").asc_nulls_last()]
    return top_k(ranges.select("asset_id", "diff_price"), order, 1)


def at_anchor_second(df: DataFrame, anchor: DataFrame) -> DataFrame:
    """Rows stamped in the same clock second (UTC) as the one-row ``anchor``,
    with both cut times: ``updated_at_modified`` and ``control_date``.

    The anchor is at most one row, so broadcasting it is bounded.
    """
    control = anchor.select(utc_second("updated_at").alias("control_date"))
    cut = df.withColumn("updated_at_modified", utc_second("updated_at"))
    return cut.join(F.broadcast(control), cut["updated_at_modified"] == control["control_date"], "inner")


def watchlist_at_worst_decline(
    assets: DataFrame, as_of=DEFAULT_AS_OF, watchlist: Iterable[str] | DataFrame = ()
) -> DataFrame:
    """Hourly change of watched decliners stamped in the anchor's clock second.

    The anchor is :func:`worst_decliner_24h`'s row. Rows qualify on
    ``change_24h < 0`` and report ``change_1h``. ``watchlist`` is a list of
    ids or a one-column DataFrame of ids (a semi join, for long lists).
    """
    day = since_day_start(assets, as_of)
    anchor = worst_decliner_24h(assets, as_of)
    candidates = decliners(day, "change_24h")
    if isinstance(watchlist, DataFrame):
        ids = watchlist.select(F.col(watchlist.columns[0]).alias("asset_id")).distinct()
        candidates = attach_per_key(candidates, ids, ["asset_id"], "left_semi")
    else:
        candidates = in_watchlist(candidates, list(watchlist))
    matched = at_anchor_second(candidates, anchor)
    return distinct_snapshots(
        matched.select("snapshot_id", "asset_id", "change_1h", "updated_at_modified", "control_date")
    )


def latest_assets(assets: DataFrame) -> DataFrame:
    """Current board: every asset's newest snapshot or tied snapshots."""
    return latest_per_asset(assets).select(
        "snapshot_id",
        "asset_id",
        "name",
        "price",
        "change_1h",
        "change_24h",
        "change_7d",
        "volume_24h",
        "status",
        "updated_at",
    )


def _top_movers(assets: DataFrame, as_of, k: int, gainers: bool) -> DataFrame:
    day = since_day_start(assets, as_of).where(F.col("asset_id").isNotNull())
    change = usable("change_24h")
    pick = change.desc_nulls_last() if gainers else change.asc_nulls_last()
    chosen = newest_row(day, ["asset_id"], [F.col("updated_at").desc(), pick, F.col("snapshot_id").asc()])
    moved = chosen.where(is_number("change_24h") & ((F.col("change_24h") > 0) if gainers else (F.col("change_24h") < 0)))
    order = [F.col("change_24h").desc() if gainers else F.col("change_24h").asc(), F.col("asset_id").asc()]
    ranked = ranked_top_k(moved, order, k)
    return ranked.select("rank", "asset_id", "snapshot_id", "change_24h", "price", "updated_at")


def top_k_decliners(assets: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` assets whose newest snapshot of the day fell most over 24 hours."""
    return _top_movers(assets, as_of, k, gainers=False)


def top_k_gainers(assets: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` assets whose newest snapshot of the day rose most over 24 hours."""
    return _top_movers(assets, as_of, k, gainers=True)


# Jobs over a folder of stored tables, with the defaults above.


def assets_above_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets_above_price(read_assets(spark, data_dir))


def assets_drop_1h_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets_drop_1h(read_assets(spark, data_dir))


def assets_drop_24h_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets_drop_24h(read_assets(spark, data_dir))


def worst_decliner_24h_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return worst_decliner_24h(read_assets(spark, data_dir))


def widest_price_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return widest_price_range(read_assets(spark, data_dir))


def price_range_by_asset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_range_by_asset(read_assets(spark, data_dir))


def watchlist_at_worst_decline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist is every asset some portfolio holds."""
    held = read_holdings(spark, data_dir).select("asset_id").where(F.col("asset_id").isNotNull())
    return watchlist_at_worst_decline(read_assets(spark, data_dir), watchlist=held)


def latest_assets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_assets(read_assets(spark, data_dir))


def top_k_decliners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k_decliners(read_assets(spark, data_dir))


def top_k_gainers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k_gainers(read_assets(spark, data_dir))
