"""Continuous ingest of feed page fetches as they land.

Each micro-batch appends its raw fetches to a landing table and then runs the
batch ingest over the crawls it touched. A crawl waits until its last page (one
whose ``next`` cursor is not all digits) has arrived. From then on every later
fetch of one of its pages replaces the crawl's rows, or removes them if it no longer
passes. :func:`settle_crawls` decides the crawls that still wait at the
end of a stream.

Replays are harmless: of a fetch that landed twice one copy counts, and a crawl whose
counted fetches have not changed is left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from quotewise.functions.timeutil import utc_date
from quotewise.operators.sequence import attach_per_key
from quotewise.plans import ingest
from quotewise.sources import loads, schemas, sinks
from quotewise.sources.pages import NEXT_CURSOR_PATTERN, FeedKind, decode_pages


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Landed fetches, stored by the date of their crawl (``crawl_date``)."""
    stored = StructType([*schemas.PAGES.fields, StructField("crawl_date", DateType())])
    return spark.read.schema(stored).parquet(landing)


def finished_crawls(pages: DataFrame, kind: FeedKind) -> DataFrame:
    """Crawls whose counted fetches include a page ending the cursor chain."""
    counted = decode_pages(ingest.counted_fetches(pages), kind)
    last_page = F.col(f"page.{kind.array_field}").isNotNull() & ~F.coalesce(
        F.col("page.next").rlike(NEXT_CURSOR_PATTERN), F.lit(False)
    )
    return counted.where(last_page).select("run_id").distinct()


def ingest_touched(fetches: DataFrame, landing: str, kind: FeedKind, target: str) -> None:
    """Run the ingest over the crawls of ``fetches``: those that are finished, and
    those that the table has decided before. Only their dates are read."""
    spark = fetches.sparkSession
    touched = fetches.select("run_id").distinct()  # one row per crawl
    first, last = fetches.agg(F.min(utc_date("run_ts")), F.max(utc_date("run_ts"))).first()
    landed = read_landing(spark, landing).where(F.col("crawl_date").between(F.lit(first), F.lit(last)))
    pages = attach_per_key(landed, touched, ["run_id"], "left_semi")
    ready = finished_crawls(pages, kind).unionByName(loads.crawl_log(spark, target).select("run_id"))
    ingest.run_ingest(pages, kind, target, ready)


def start_page_ingest(
    spark: SparkSession,
    source: str,
    kind: FeedKind,
    landing: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest page fetches from the files arriving in ``source``."""
    reader = spark.readStream.schema(schemas.PAGES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    stream = reader.parquet(source)

    def batch(fetches: DataFrame, batch_id: int) -> None:
        if not fetches.isEmpty():
            fetches.withColumn("crawl_date", utc_date("run_ts")).write.mode("append").partitionBy("crawl_date").parquet(landing)
            ingest_touched(fetches, landing, kind, target)

    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def settle_crawls(spark: SparkSession, landing: str, kind: FeedKind, target: str) -> None:
    """Decide every landed crawl: the end-of-stream step."""
    if sinks.path_exists(spark, landing):
        ingest.run_ingest(read_landing(spark, landing).drop("crawl_date"), kind, target)
