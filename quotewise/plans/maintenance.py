"""Table maintenance: taking copies out of a snapshot table, thinning out old
market snapshots, and keyed current-state tables merged from snapshot batches.

All write complete new data first and then put it in place at once, so a
reader never sees a half-written table and a rerun after a stop starts from a
whole one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from quotewise.functions.predicates import is_number
from quotewise.functions.timeutil import utc_date, utc_midnight
from quotewise.sources import schemas, sinks, versions

#: Market snapshots before this day are thinned out.
DEFAULT_KEEP_FROM = dt.date(2024, 1, 24)

CURRENT_ASSET_COLUMNS = ["asset_id", "snapshot_id", "name", "price", "change_1h", "change_24h", "status", "updated_at"]
CURRENT_MARKET_COLUMNS = [
    "exchange_id", "symbol", "snapshot_id", "base_asset", "quote_asset", "price", "change_24h", "updated_at",
    "hour_minute",
]


def stored_schema(snapshots: StructType) -> StructType:
    """A date-partitioned snapshot table: snapshot columns plus ``snapshot_date``."""
    return StructType([*snapshots.fields, StructField("snapshot_date", DateType())])


def read_snapshot_table(spark: SparkSession, path: str, snapshots: StructType = schemas.ASSETS) -> DataFrame:
    return spark.read.schema(stored_schema(snapshots)).parquet(versions.current_path(spark, path))


def compact_snapshots(spark: SparkSession, path: str, snapshots: StructType = schemas.ASSETS) -> bool:
    """Rewrite a snapshot table with one row per snapshot id.

    A table without copies is left as it is; returns whether there were any.
    """
    table = read_snapshot_table(spark, path, snapshots)
    copies = F.count("*") - F.count_distinct("snapshot_id")
    if table.groupBy("snapshot_date").agg(copies.alias("copies")).where("copies > 0").isEmpty():
        return False
    versions.replace_rows(table.distinct(), path)
    return True


def thin_market_history(markets: DataFrame, keep_from: dt.date | str = DEFAULT_KEEP_FROM) -> DataFrame:
    """The market snapshots that are worth keeping, one row per snapshot id.

    Snapshots since ``keep_from``, and those without a time, all stay. Of each
    earlier UTC date a market keeps the rows with its first, last, highest and
    lowest price, so its daily open, high, low and close do not change. Earlier
    snapshots without a price go.
    """
    since = utc_midnight(keep_from)
    recent = markets.where(F.col("updated_at").isNull() | (F.col("updated_at") >= since)).distinct()
    row = F.struct(*markets.columns)
    order = ["updated_at", "snapshot_id"]
    days = markets.where((F.col("updated_at") < since) & is_number("price")).groupBy("exchange_id", "symbol", utc_date("updated_at"))
    kept = days.agg(
        F.array_distinct(
            F.array(
                F.min_by(row, F.struct(*order)),
                F.max_by(row, F.struct(*order)),
                F.min_by(row, F.struct(-F.col("price"), *order)),
                F.min_by(row, F.struct("price", *order)),
            )
        ).alias("kept")
    )
    return recent.unionByName(kept.select(F.inline("kept")))


def thin_market_table(spark: SparkSession, path: str, keep_from: dt.date | str = DEFAULT_KEEP_FROM) -> None:
    """Rewrite a stored market table with the rows of :func:`thin_market_history`."""
    versions.replace_rows(thin_market_history(read_snapshot_table(spark, path, schemas.MARKETS), keep_from), path)


def newest_per_key(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: greatest ``updated_at``, ties to the largest ``snapshot_id``.

    Written as ``max`` over a struct led by the ordering columns, a plain
    aggregate that Spark combines inside each partition before the shuffle.
    """
    rest = [c for c in columns if c not in (*keys, "updated_at", "snapshot_id")]
    best = F.max(F.struct("updated_at", "snapshot_id", *rest)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*columns)


def merge_current(current: DataFrame | None, batch: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current-state table after merging ``batch``.

    Incoming rows with a null key part or null ``updated_at`` never enter. A
    row replaces its key's stored row when it is newer, or equally new with a
    larger ``snapshot_id``; otherwise it is ignored, so copies and a batch
    merged twice change nothing.
    """
    usable = batch.where(F.col("updated_at").isNotNull())
    for k in keys:
        usable = usable.where(F.col(k).isNotNull())
    rows = usable.select(*columns)
    if current is not None:
        rows = current.select(*columns).unionByName(rows)
    return newest_per_key(rows, keys, columns)


def merge_into_table(
    spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str], columns: Sequence[str], schema: StructType
) -> str | None:
    """Merge a batch into the current-state table stored at ``path``.

    Returns the name the previous version was kept under (see
    :func:`quotewise.sources.sinks.swap_table`), or ``None``.
    """
    sinks.recover_table(spark, path)
    exists = sinks.path_exists(spark, path)
    current = spark.read.schema(schema).parquet(path) if exists else None
    merged = merge_current(current, batch, keys, columns)
    staged = f"{path.rstrip('/')}.merging-{uuid.uuid4().hex}"
    merged.write.mode("overwrite").parquet(staged)
    if not exists:
        sinks.place_new_table(spark, staged, path)
        return None
    return sinks.swap_table(spark, staged, path)


def current_schema(source: StructType, columns: Sequence[str]) -> StructType:
    return StructType([source[c] for c in columns])


def upsert_current_assets(spark: SparkSession, path: str, batch: DataFrame) -> str | None:
    """Merge an asset snapshot batch into the current table keyed by ``asset_id``."""
    return merge_into_table(
        spark, path, batch, ["asset_id"], CURRENT_ASSET_COLUMNS, current_schema(schemas.ASSETS, CURRENT_ASSET_COLUMNS)
    )


def upsert_current_markets(spark: SparkSession, path: str, batch: DataFrame) -> str | None:
    """Merge a market snapshot batch into the current table keyed by ``(exchange_id, symbol)``."""
    return merge_into_table(
        spark,
        path,
        batch,
        ["exchange_id", "symbol"],
        CURRENT_MARKET_COLUMNS,
        current_schema(schemas.MARKETS, CURRENT_MARKET_COLUMNS),
    )
