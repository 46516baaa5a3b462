"""Declared schemas of the stored tables and of the feed's JSON pages.

Reads always pass these schemas, so no job depends on schema inference and
the Parquet scan reads only the columns a plan needs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ASSETS = StructType(
    [
        StructField("snapshot_id", LongType(), False),
        StructField("asset_id", StringType()),
        StructField("name", StringType()),
        StructField("price", DoubleType()),
        StructField("volume_24h", DoubleType()),
        StructField("change_1h", DoubleType()),
        StructField("change_24h", DoubleType()),
        StructField("change_7d", DoubleType()),
        StructField("status", StringType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
    ]
)

MARKETS = StructType(
    [
        StructField("snapshot_id", LongType(), False),
        StructField("exchange_id", StringType()),
        StructField("symbol", StringType()),
        StructField("base_asset", StringType()),
        StructField("quote_asset", StringType()),
        StructField("price_unconverted", DoubleType()),
        StructField("price", DoubleType()),
        StructField("change_24h", DoubleType()),
        StructField("spread", DoubleType()),
        StructField("volume_24h", DoubleType()),
        StructField("status", StringType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
        StructField("hour_minute", StringType(), False),
    ]
)

HOLDINGS = StructType(
    [
        StructField("holding_id", LongType(), False),
        StructField("customer_id", LongType()),
        StructField("exchange_id", StringType()),
        StructField("asset_id", StringType()),
    ]
)

TRADES = StructType(
    [
        StructField("trade_id", LongType(), False),
        StructField("holding_id", LongType(), False),
        StructField("quantity_e8", LongType(), False),
        StructField("price", DoubleType()),
        StructField("traded_at", TimestampType(), False),
    ]
)

WATCHLIST = StructType(
    [
        StructField("watch_id", LongType(), False),
        StructField("customer_id", LongType()),
        StructField("asset_id", StringType()),
        StructField("rule", StringType(), False),
        StructField("threshold", DoubleType()),
        StructField("created_at", TimestampType(), False),
    ]
)

PAGES = StructType(
    [
        StructField("page_id", LongType(), False),
        StructField("run_id", LongType(), False),
        StructField("run_ts", TimestampType(), False),
        StructField("start", StringType(), False),
        StructField("fetched_at", TimestampType(), False),
        StructField("body", StringType(), False),
    ]
)

# Record fields of a feed page. Numbers are read as doubles; both times stay
# text here and are validated and parsed by the ingest.
ASSET_RECORD = StructType(
    [
        StructField("asset_id", StringType()),
        StructField("name", StringType()),
        StructField("price", DoubleType()),
        StructField("volume_24h", DoubleType()),
        StructField("change_1h", DoubleType()),
        StructField("change_24h", DoubleType()),
        StructField("change_7d", DoubleType()),
        StructField("status", StringType()),
        StructField("created_at", StringType()),
        StructField("updated_at", StringType()),
    ]
)

MARKET_RECORD = StructType(
    [
        StructField("exchange_id", StringType()),
        StructField("symbol", StringType()),
        StructField("base_asset", StringType()),
        StructField("quote_asset", StringType()),
        StructField("price_unconverted", DoubleType()),
        StructField("price", DoubleType()),
        StructField("change_24h", DoubleType()),
        StructField("spread", DoubleType()),
        StructField("volume_24h", DoubleType()),
        StructField("status", StringType()),
        StructField("created_at", StringType()),
        StructField("updated_at", StringType()),
    ]
)


def page_body(array_field: str, record: StructType) -> StructType:
    """Schema of one response body: the record array and the next cursor."""
    return StructType(
        [
            StructField(array_field, ArrayType(record)),
            StructField("next", StringType()),
        ]
    )


ASSET_PAGE_BODY = page_body("assets", ASSET_RECORD)
MARKET_PAGE_BODY = page_body("markets", MARKET_RECORD)

TABLES = {
    "assets": ASSETS,
    "markets": MARKETS,
    "holdings": HOLDINGS,
    "trades": TRADES,
    "watchlist": WATCHLIST,
    "asset_pages": PAGES,
    "market_pages": PAGES,
}

__all__ = [
    "ASSETS",
    "MARKETS",
    "HOLDINGS",
    "TRADES",
    "WATCHLIST",
    "PAGES",
    "ASSET_RECORD",
    "MARKET_RECORD",
    "ASSET_PAGE_BODY",
    "MARKET_PAGE_BODY",
    "TABLES",
    "page_body",
]
