"""Row filters and derived measures used by the screens and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.functions.timeutil import as_date, utc_midnight


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def is_number(c: Column | str) -> Column:
    """True for a non-null, non-NaN value."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def usable(c: Column | str) -> Column:
    """The value itself when it is a number, else null; sums then skip NaN."""
    x = _col(c)
    return F.when(is_number(x), x)


def in_date_folders(df: DataFrame, first: dt.date, last: dt.date | None = None, ts: str = "updated_at") -> DataFrame:
    """Read only the date folders that can hold the days ``first`` to ``last``.

    Tables stored with :func:`quotewise.sources.sinks.append_snapshots` have the
    partition column ``snapshot_date``, the UTC date of ``updated_at``; other
    tables pass through.
    """
    if ts != "updated_at" or "snapshot_date" not in df.columns:
        return df
    day = F.col("snapshot_date")
    return df.where(day >= F.lit(first) if last is None else day.between(F.lit(first), F.lit(last)))


def since_day_start(df: DataFrame, as_of: dt.date | str, ts: str = "updated_at") -> DataFrame:
    """Rows stamped at or after ``as_of`` 00:00 UTC, later days included.

    Written as a range comparison on the raw column, so Parquet receives it
    as a pushed filter; null times fail the comparison and drop out.
    """
    return in_date_folders(df, as_date(as_of), ts=ts).where(F.col(ts) >= utc_midnight(as_date(as_of)))


def between_days(
    df: DataFrame, from_date: dt.date | str, to_date: dt.date | str, ts: str = "updated_at"
) -> DataFrame:
    """Rows whose UTC date lies in ``[from_date, to_date]``, as a pushed range."""
    end = as_date(to_date) + dt.timedelta(days=1)
    days = in_date_folders(df, as_date(from_date), as_date(to_date), ts)
    return days.where((F.col(ts) >= utc_midnight(as_date(from_date))) & (F.col(ts) < utc_midnight(end)))


def decliners(df: DataFrame, change: str) -> DataFrame:
    """Strictly negative change; null and NaN never pass."""
    return df.where(is_number(change) & (F.col(change) < 0))


def price_above(df: DataFrame, amount: float) -> DataFrame:
    """Strictly above ``amount``; null and NaN prices never pass."""
    return df.where(is_number("price") & (F.col("price") > F.lit(float(amount))))


def prior_price(price: Column | str, change: Column | str) -> Column:
    """Price before the change, reading the change as an absolute difference."""
    return _col(price) - _col(change)


def drop_exceeds(price: Column | str, change: Column | str, ratio: float) -> Column:
    """A fall larger than ``ratio`` of the prior price, strictly.

    A zero, null or NaN divisor or value fails the test rather than raising.
    """
    prior = prior_price(price, change)
    fall = F.try_divide(-_col(change), F.when(is_finite(prior) & (prior != 0), prior))
    return (
        is_number(change)
        & (_col(change) < 0)
        & is_number(price)
        & is_number(fall)
        & (fall > F.lit(float(ratio)))
    )


def in_watchlist(df: DataFrame, ids: list[str], column: str = "asset_id") -> DataFrame:
    """Exact membership in a literal list of ids."""
    return df.where(F.col(column).isin(list(ids)))


def for_pair(markets: DataFrame, exchange_id: str, asset_id: str) -> DataFrame:
    """Market rows of one pair: exact, case-sensitive equality on both keys."""
    return markets.where((F.col("exchange_id") == F.lit(exchange_id)) & (F.col("base_asset") == F.lit(asset_id)))


def with_prior_price(df: DataFrame, horizon: str) -> DataFrame:
    """Add ``price_<horizon>_ago`` = price minus ``change_<horizon>``."""
    return df.withColumn(f"price_{horizon}_ago", prior_price("price", f"change_{horizon}"))


def project_quotes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the result columns, in order, dropping helper columns."""
    return df.select(*columns)
