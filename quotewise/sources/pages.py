"""Parsing of stored feed responses into typed snapshot rows.

A stored fetch holds one response body of the paged feed: a JSON object with
a record array (``assets`` or ``markets``) and a ``next`` cursor. Bodies are
decoded with ``from_json`` and an explicit schema, so parsing runs inside the
JVM, partition by partition, with no Python on the row path. A body that is
not such an object (an HTML error, an empty or cut response, an error object)
decodes to a null array and yields no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from quotewise.functions.timeutil import hour_minute_label
from quotewise.sources import schemas

# Accepted feed time text: date, 'T', time, an optional fraction of 1 to 6
# digits, and no zone. Patterns end in \z, not $, which would also accept a
# trailing line break.
UPDATED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
CREATED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
# Parse format for the accepted text once a UTC zone marker is appended.
FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# A cursor that announces another page: one or more ASCII digits.
NEXT_CURSOR_PATTERN = r"^[0-9]+\z"
# A body that starts with { and ends with }, line breaks included. The class
# [\s\S] means the same as the dot, but tasks on one machine slow each other
# down when they match it.
WHOLE_OBJECT_PATTERN = r"(?s)^\s*\{.*\}\s*$"


@dataclass(frozen=True)
class FeedKind:
    """What differs between the asset feed and the market feed."""

    array_field: str
    body: StructType
    record: StructType


ASSET_FEED = FeedKind("assets", schemas.ASSET_PAGE_BODY, schemas.ASSET_RECORD)
MARKET_FEED = FeedKind("markets", schemas.MARKET_PAGE_BODY, schemas.MARKET_RECORD)


def parse_utc(text: Column) -> Column:
    """Timestamp of feed time text read as UTC, or null when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(FEED_TIME_FORMAT))


def valid_updated_at(text: Column) -> Column:
    return text.isNotNull() & text.rlike(UPDATED_AT_PATTERN) & parse_utc(text).isNotNull()


def valid_created_at(text: Column) -> Column:
    head = F.substring(text, 1, 19)
    return text.isNotNull() & head.rlike(CREATED_AT_PATTERN) & parse_utc(head).isNotNull()


def decode_pages(pages: DataFrame, kind: FeedKind) -> DataFrame:
    """Each fetch with its decoded body as ``page`` (record array may be null).

    A body must be one JSON object and nothing else. The parser stops after the
    first value it finds, so the body is read as the only element of a list
    with a field behind it: text after the object keeps that field from being found.
    """
    frame = StructType([StructField("page", ArrayType(kind.body)), StructField("end", IntegerType())])
    framed = F.from_json(F.concat(F.lit('{"page": ['), "body", F.lit('], "end": 1}')), frame, {"allowSingleQuotes": "false"})
    whole = F.col("body").rlike(WHOLE_OBJECT_PATTERN) & F.col("_framed.end").isNotNull() & (F.size("_framed.page") == 1)
    return pages.withColumn("_framed", framed).withColumn("page", F.when(whole, F.col("_framed.page")[0])).drop("_framed")


def explode_records(decoded: DataFrame, kind: FeedKind) -> DataFrame:
    """One row per record of every body that holds the record array, with
    its 0-based ``position``, the page's ``next`` cursor and ``has_next``.

    The outer form keeps a row without ``position`` for other bodies, dropped
    afterwards. From the inner form Spark derives a filter on the array, which it
    moves to the scan, where every body is decoded once more.
    """
    records = decoded.select("*", F.posexplode_outer(f"page.{kind.array_field}").alias("position", "record"))
    records = records.where(F.col("position").isNotNull())
    nxt = F.col("page.next")
    return records.withColumn("next_cursor", nxt).withColumn(
        "has_next", F.when(nxt.isNotNull(), nxt.rlike(NEXT_CURSOR_PATTERN))
    )


def page_records(pages: DataFrame, kind: FeedKind, fields: list[str]) -> DataFrame:
    """Every parseable fetch flattened to one row per record, repeats and
    pages of failed crawls included, for inspecting the raw feed."""
    rows = explode_records(decode_pages(pages, kind), kind)
    picked = [F.col(f"record.{f}").alias(f) for f in fields]
    return rows.select(
        "page_id",
        "run_id",
        "start",
        F.col("position").cast("int").alias("position"),
        "has_next",
        "next_cursor",
        *picked,
        F.col("record.updated_at").alias("updated_at_text"),
    )


def typed_records(records: DataFrame, kind: FeedKind) -> DataFrame:
    """Record fields as typed snapshot columns: numbers as doubles, text
    unchanged, ``created_at`` cut to whole seconds and ``updated_at`` with
    its fraction, both read as UTC."""
    cols = []
    for field in kind.record.fieldNames():
        c = F.col(f"record.{field}")
        if field == "created_at":
            c = parse_utc(F.substring(c, 1, 19))
        elif field == "updated_at":
            c = parse_utc(c)
        cols.append(c.alias(field))
    return records.select(*[c for c in records.columns if c not in ("page", "record", "body")], *cols)


def run_label(run_ts: Column) -> Column:
    """The ``HH:mm`` label of a crawl's clock in UTC, shared by all its rows."""
    return hour_minute_label(run_ts)


def explode_asset_pages(pages: DataFrame) -> DataFrame:
    """One row per record of every asset page body, the last page included."""
    return explode_records(decode_pages(pages, ASSET_FEED), ASSET_FEED)


def explode_market_pages(pages: DataFrame) -> DataFrame:
    """One row per record of every market page body, the last page included."""
    return explode_records(decode_pages(pages, MARKET_FEED), MARKET_FEED)


def normalize_assets(raw: DataFrame) -> DataFrame:
    """The asset fields of exploded records, typed, times parsed as UTC."""
    return typed_records(raw, ASSET_FEED)


def normalize_markets(raw: DataFrame, run_ts: Column | str = "run_ts") -> DataFrame:
    """The market fields of exploded records, typed, plus the crawl's ``HH:mm``."""
    ts = F.col(run_ts) if isinstance(run_ts, str) else run_ts
    return typed_records(raw, MARKET_FEED).withColumn("hour_minute", run_label(ts))
