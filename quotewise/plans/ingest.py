"""Ingest of stored feed pages into the snapshot tables.

A crawl (``run_id``) follows the feed's cursor from ``"0"``; each fetch is
stored with its body. Only the newest fetch of each ``(run_id, start)``
counts. A crawl loads whole or not at all: every counted page must decode to
an object with the record array, and every record must carry a valid
``updated_at`` and ``created_at``. Failed crawls go to a quarantine with the
first failed rule. Loaded rows get a reproducible ``snapshot_id`` and count all
at once (see :mod:`quotewise.sources.loads`), so a stopped run can simply be
started again, and a later fetch of a page replaces what its crawl had loaded.

Validation runs on the record arrays with ``forall`` and the row expansion
with ``posexplode``. Bodies are parsed where they are read and never shuffled or
sorted: the counted fetches and the verdicts are small tables that are joined to
them. So a crawl may hold any number of pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from quotewise.operators.sequence import attach_per_key
from quotewise.operators.snapshots import newest_row
from quotewise.sources import loads, schemas, sinks
from quotewise.sources.pages import (
    ASSET_FEED,
    MARKET_FEED,
    FeedKind,
    decode_pages,
    explode_asset_pages,
    explode_market_pages,
    normalize_assets,
    normalize_markets,
    page_records,
    valid_created_at,
    valid_updated_at,
)
from quotewise.sources.tables import read_asset_pages, read_market_pages

# Quarantine reasons, in the order the rules are checked.
REASONS = ["not_a_page", "bad_updated_at", "bad_created_at"]

ASSET_PAGE_FIELDS = ["asset_id", "price"]
MARKET_PAGE_FIELDS = ["exchange_id", "base_asset", "price"]


FETCH = ["run_id", "start", "fetched_at", "page_id"]


def newest_fetches(pages: DataFrame) -> DataFrame:
    """The columns ``FETCH`` of the fetch that counts for each ``(run_id, start)``:
    latest ``fetched_at``, then the largest ``page_id``. ``n_copies`` tells how often
    it is stored. No body is read for it."""
    fetches = pages.groupBy(*FETCH).agg(F.count("*").alias("n_copies"))
    newest = fetches.groupBy("run_id", "start").agg(F.max(F.struct("fetched_at", "page_id", "n_copies")).alias("_newest"))
    return newest.select("run_id", "start", "_newest.*")


def counted_fetches(pages: DataFrame) -> DataFrame:
    """The rows of ``pages`` that count: one for each ``(run_id, start)``, chosen as
    in :func:`newest_fetches`."""
    sinks.work_root(pages.sparkSession)
    fetch = F.struct(*FETCH).alias("_fetch")  # structs are equal also where a field is null
    newest = newest_fetches(pages).select(fetch, "n_copies").checkpoint()
    kept = attach_per_key(pages.select("*", fetch), newest, ["_fetch"])
    once = kept.where("n_copies = 1")
    if not newest.where("n_copies > 1").isEmpty():
        once = once.unionByName(newest_row(kept.where("n_copies > 1"), ["run_id", "start"], [F.col("run_ts")]))
    return once.select(*pages.columns)


def _page_reason(kind: FeedKind) -> Column:
    records = F.col(f"page.{kind.array_field}")
    return (
        F.when(records.isNull(), REASONS[0])
        .when(~F.forall(records, lambda r: valid_updated_at(r["updated_at"])), REASONS[1])
        .when(~F.forall(records, lambda r: valid_created_at(r["created_at"])), REASONS[2])
    )


def crawl_verdicts(pages: DataFrame, kind: FeedKind) -> DataFrame:
    """Per crawl: ``reason`` of the first failed rule, null when it loads."""
    return _verdicts(counted_fetches(pages), kind)


def _verdicts(counted: DataFrame, kind: FeedKind) -> DataFrame:
    checked = decode_pages(counted, kind).withColumn("_reason", _page_reason(kind))
    # Position of the reason in REASONS; a page that passes ranks last.
    rank = F.coalesce(F.array_position(F.array(*[F.lit(r) for r in REASONS]), F.col("_reason")) - 1, F.lit(len(REASONS)))
    verdicts = checked.groupBy("run_id").agg(
        F.min(rank).alias("_rank"),
        F.min("run_ts").alias("run_ts"),
        F.count("*").alias("n_pages"),
    )
    reason = F.element_at(F.array(*[F.lit(r) for r in REASONS], F.lit(None).cast("string")), (F.col("_rank") + 1).cast("int"))
    return verdicts.select("run_id", "run_ts", "n_pages", reason.alias("reason"))


def load_crawls(pages: DataFrame, kind: FeedKind) -> tuple[DataFrame, DataFrame]:
    """Typed rows of every loadable crawl, and the quarantine of failed crawls.

    Rows carry ``run_id``, ``start``, ``position``, the record's fields, a
    ``snapshot_id`` hashed from ``(run_id, start, position)`` and, for
    markets, the crawl's ``hour_minute`` label.
    """
    rows, verdicts = _decide_crawls(pages, kind)
    return rows, verdicts.where(F.col("reason").isNotNull())


def _decide_crawls(pages: DataFrame, kind: FeedKind) -> tuple[DataFrame, DataFrame]:
    """Typed rows of every loadable crawl, and the verdicts on all crawls."""
    counted = counted_fetches(pages)
    verdicts = _verdicts(counted, kind).checkpoint()  # one row per crawl
    counted = attach_per_key(counted, verdicts.where(F.col("reason").isNull()).select("run_id"), ["run_id"], "left_semi")
    if kind is MARKET_FEED:
        rows = normalize_markets(explode_market_pages(counted), "run_ts")
    else:
        rows = normalize_assets(explode_asset_pages(counted))
    rows = rows.withColumn("position", F.col("position").cast("int")).withColumn(
        "snapshot_id", F.xxhash64("run_id", "start", "position")
    )
    fields = list(kind.record.fieldNames())
    extra = ["hour_minute"] if kind is MARKET_FEED else []
    return rows.select("run_id", "start", "position", "snapshot_id", *fields, *extra), verdicts


def ingest_asset_pages(pages: DataFrame) -> DataFrame:
    """Typed asset snapshot rows of every loadable crawl."""
    rows, _ = load_crawls(pages, ASSET_FEED)
    return rows


def ingest_market_pages(pages: DataFrame) -> DataFrame:
    """Typed market snapshot rows of every loadable crawl, labelled ``HH:mm``."""
    rows, _ = load_crawls(pages, MARKET_FEED)
    return rows


def stored_schema(kind: FeedKind) -> StructType:
    """Schema of a snapshot table written by the ingest."""
    record = [
        f if f.name not in ("created_at", "updated_at") else StructField(f.name, schemas.ASSETS["updated_at"].dataType)
        for f in kind.record.fields
    ]
    extra = [StructField("hour_minute", StringType())] if kind is MARKET_FEED else []
    return StructType(
        [
            StructField("start", StringType()),
            StructField("position", IntegerType()),
            StructField("snapshot_id", LongType()),
            *record,
            *extra,
            StructField("run_id", LongType()),
            StructField("snapshot_date", DateType()),
        ]
    )


def changed_crawls(pages: DataFrame, target: str) -> DataFrame:
    """``run_id`` and ``state`` of the crawls whose counted fetches are not those
    that the table's log was decided on. No body is read for it."""
    states = newest_fetches(pages).groupBy("run_id").agg(F.bit_xor(F.xxhash64("start", "page_id")).alias("state"))
    known = loads.crawl_log(pages.sparkSession, target).select("run_id", "state")
    return states.join(known, ["run_id", "state"], "left_anti")


def run_ingest(pages: DataFrame, kind: FeedKind, target: str, crawls: DataFrame | None = None) -> DataFrame:
    """Decide every new or changed crawl of ``pages`` (of ``crawls``, if given):
    load it, or refuse it with the first failed rule. Returns the log entries
    written now. Safe to stop at any point and to run again."""
    sinks.work_root(pages.sparkSession)
    pending = changed_crawls(pages, target)
    if crawls is not None:
        pending = pending.join(crawls.select("run_id").distinct(), "run_id", "left_semi")
    pending = pending.checkpoint()  # one row per crawl to load
    if pending.isEmpty():
        return pages.sparkSession.createDataFrame([], loads.LOG)
    rows, verdicts = _decide_crawls(attach_per_key(pages, pending.select("run_id"), ["run_id"], "left_semi"), kind)
    return loads.write_load(rows, verdicts.join(pending, "run_id"), target)


def read_ingested(spark: SparkSession, target: str, kind: FeedKind) -> DataFrame:
    return loads.read_loaded(spark, target, stored_schema(kind))


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The crawls that were refused, with the first failed rule."""
    return loads.crawl_log(spark, target).where("reason is not null").select("run_id", "run_ts", "n_pages", "reason")


ASSET_COLUMNS = [
    "run_id", "start", "position", "asset_id", "name", "price", "volume_24h", "change_1h", "change_24h",
    "change_7d", "status", "created_at", "updated_at",
]
MARKET_COLUMNS = [
    "run_id", "start", "position", "exchange_id", "symbol", "base_asset", "quote_asset", "price_unconverted",
    "price", "change_24h", "spread", "volume_24h", "status", "created_at", "updated_at", "hour_minute",
]


def asset_page_records(pages: DataFrame) -> DataFrame:
    """Every parseable asset page fetch, one row per record, with cursor facts."""
    return page_records(pages, ASSET_FEED, ASSET_PAGE_FIELDS)


def market_page_records(pages: DataFrame) -> DataFrame:
    """Every parseable market page fetch, one row per record, with cursor facts."""
    return page_records(pages, MARKET_FEED, MARKET_PAGE_FIELDS).drop("next_cursor")


# Jobs over a folder of stored tables.


def ingest_asset_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all stored asset pages into a new table in the
    session's work folder and read the loaded rows back."""
    target = sinks.fresh_path(spark, "assets")
    run_ingest(read_asset_pages(spark, data_dir), ASSET_FEED, target)
    return read_ingested(spark, target, ASSET_FEED).select(*ASSET_COLUMNS)


def ingest_market_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all stored market pages into a new table in the
    session's work folder and read the loaded rows back."""
    target = sinks.fresh_path(spark, "markets")
    run_ingest(read_market_pages(spark, data_dir), MARKET_FEED, target)
    return read_ingested(spark, target, MARKET_FEED).select(*MARKET_COLUMNS)


def asset_page_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return asset_page_records(read_asset_pages(spark, data_dir))


def market_page_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_page_records(read_market_pages(spark, data_dir))
