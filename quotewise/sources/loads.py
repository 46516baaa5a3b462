"""Snapshot tables that take crawls whole, and can take them again.

Rows are stored by date and carry the id of the load that wrote them. A log
beside the table says, for every crawl, which load holds its rows, or why it
was refused. A row counts only if the log's newest entry for its crawl names its
load. So one rename, which adds a load's entries to the log, makes all its
crawls visible at once, and also replaces or removes what earlier loads held.
A load that stopped before that rename has left nothing that counts; Spark
clears its unfinished files with the next append.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotewise.operators.sequence import attach_per_key
from quotewise.operators.snapshots import newest_row
from quotewise.sources import sinks

#: ``state`` stands for the fetches that an entry was decided on.
LOG = "run_id long, run_ts timestamp, n_pages long, state long, reason string, load_id string, entry int"


def _log_path(target: str) -> str:
    return f"{target.rstrip('/')}-loads"


def crawl_log(spark: SparkSession, target: str) -> DataFrame:
    """The newest entry of every crawl; ``reason`` is null if it is loaded."""
    path = _log_path(target)
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], LOG)
    return newest_row(spark.read.schema(LOG).parquet(path), ["run_id"], [F.col("entry").desc()])


def write_load(rows: DataFrame, decided: DataFrame, target: str) -> DataFrame:
    """Append ``rows`` and then log the ``decided`` crawls. Returns the new entries.

    Two loads at the same time cannot both log: one rename fails, and that load
    must be run again.
    """
    spark, load_id = rows.sparkSession, uuid.uuid4().hex
    sinks.append_snapshots(rows.withColumn("load_id", F.lit(load_id)), target)
    path = _log_path(target)
    done = [int(name.split("=")[1]) for name in sinks.list_subdirs(spark, path) if name.startswith("entry=")]
    entry = max(done, default=0) + 1
    staged = f"{path}/_new-{load_id}"
    decided.withColumn("load_id", F.lit(load_id)).repartition(1).write.parquet(staged)
    place = f"{path}/entry={entry}"
    if sinks.path_exists(spark, place) or not sinks.rename(spark, staged, place):
        raise RuntimeError(f"another load wrote {place} first")
    return spark.read.schema(LOG).parquet(path).where(F.col("entry") == entry)


def read_loaded(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The rows that count, with ``snapshot_date`` for reading single days."""
    if not sinks.path_exists(spark, target):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, StructField("load_id", StringType())])).parquet(target)
    loaded = crawl_log(spark, target).where("reason is null").select("run_id", "load_id")
    return attach_per_key(rows, loaded, ["run_id", "load_id"], "left_semi").drop("load_id")
