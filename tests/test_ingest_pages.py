"""Ingest of feed pages built by the test, with the odd cases the feed
produces: error bodies, cut JSON, refetches, time formats, missing fields."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from quotewise.plans import ingest
from quotewise.sources import schemas, sinks
from quotewise.sources.pages import ASSET_FEED, MARKET_FEED, decode_pages, explode_asset_pages
from quotewise.streaming.ingest import finished_crawls

T = dt.datetime(2024, 1, 30, 9, 5, tzinfo=dt.timezone.utc)


def record(asset, updated="2024-01-30T10:00:00.1", created="2023-12-01T08:15:30.654321", **extra):
    rec = {
        "asset_id": asset, "name": f"{asset} coin", "price": 51000, "volume_24h": 12.5, "change_1h": -100,
        "change_24h": -200, "change_7d": 30, "status": "recent", "created_at": created, "updated_at": updated,
    }
    rec.update(extra)
    return rec


def body(records, nxt):
    return json.dumps({"assets": records, "next": nxt})


def pages_df(spark, rows):
    # All bodies here are made up for the test.
    data = []
    for i, (run_id, start, offset_s, text) in enumerate(rows):
        data.append((i + 1, run_id, T, start, T + dt.timedelta(seconds=offset_s), text))
    return spark.createDataFrame(data, schemas.PAGES)


@pytest.fixture()
def pages(spark):
    return pages_df(
        spark,
        [
            # Crawl 1: two pages, the first fetched twice with the same body.
            (1, "0", 0, body([record("AAA"), record("BBB", updated="2024-01-30T10:00:00")], "50")),
            (1, "0", 1, body([record("AAA"), record("BBB", updated="2024-01-30T10:00:00")], "50")),
            (1, "50", 2, body([record("CCC", price=None, extra=True), {"asset_id": "DDD", "updated_at": "2024-01-30T10:00:00.123456", "created_at": "2023-12-01T08:15:30Z"}], "")),
            # Crawl 2: an error first, then a good refetch of the same cursor.
            (2, "0", 0, "<html>502 Bad Gateway</html>"),
            (2, "0", 5, body([record("EEE")], None)),
            # Crawl 3: a good page superseded by a later error: the crawl fails.
            (3, "0", 0, body([record("FFF")], "50")),
            (3, "50", 1, body([record("GGG")], "")),
            (3, "50", 9, '{"error": "rate limited"}'),
            # Crawl 4: seven fraction digits.
            (4, "0", 0, body([record("HHH", updated="2024-01-30T10:00:00.1234567")], "")),
            # Crawl 5: a zone suffix on updated_at.
            (5, "0", 0, body([record("III", updated="2024-01-30T10:00:00Z")], "")),
            # Crawl 6: cut JSON.
            (6, "0", 0, body([record("JJJ")], "")[:40]),
            # Crawl 7: a created_at that does not parse.
            (7, "0", 0, body([record("KKK", created="yesterday")], "")),
            # Crawl 8: unicode, escaped and raw, and a name kept exactly.
            (8, "0", 0, '{"assets": [' + json.dumps(record("LLL", name=" Ünï é 🚀 ")) + "], \"next\": \"\"}"),
        ],
    )


def test_loaded_rows_and_verdicts(spark, pages):
    rows, failed = ingest.load_crawls(pages, ASSET_FEED)
    got = {(r.run_id, r.start, r.position): r for r in rows.collect()}
    assert sorted(got) == [(1, "0", 0), (1, "0", 1), (1, "50", 0), (1, "50", 1), (2, "0", 0), (8, "0", 0)]
    assert got[(1, "50", 0)].price is None and got[(1, "50", 1)].name is None
    assert got[(1, "0", 1)].updated_at == dt.datetime(2024, 1, 30, 10, 0)
    assert got[(1, "50", 1)].updated_at == dt.datetime(2024, 1, 30, 10, 0, 0, 123456)
    assert got[(1, "50", 1)].created_at == dt.datetime(2023, 12, 1, 8, 15, 30)
    assert got[(1, "0", 0)].created_at == dt.datetime(2023, 12, 1, 8, 15, 30)
    assert got[(8, "0", 0)].name == " Ünï é 🚀 "
    assert len({r.snapshot_id for r in got.values()}) == len(got)
    reasons = {r.run_id: r.reason for r in failed.collect()}
    assert reasons == {3: "not_a_page", 4: "bad_updated_at", 5: "bad_updated_at", 6: "not_a_page", 7: "bad_created_at"}


def test_result_does_not_depend_on_page_order(spark, pages):
    a, _ = ingest.load_crawls(pages, ASSET_FEED)
    b, _ = ingest.load_crawls(pages.orderBy(F.rand(3)).repartition(5), ASSET_FEED)
    assert sorted(a.collect()) == sorted(b.collect())


def test_page_records_cursor_facts(spark, pages):
    recs = ingest.asset_page_records(pages).collect()
    # Every parseable fetch counts, repeats and failed crawls included.
    assert len(recs) == 2 + 2 + 2 + 1 + 1 + 1 + 1 + 1 + 1 + 1
    by_page = {(r.page_id, r.position): r for r in recs}
    assert by_page[(1, 0)].has_next is True and by_page[(1, 0)].next_cursor == "50"
    assert by_page[(3, 0)].has_next is False and by_page[(3, 0)].next_cursor == ""
    assert by_page[(5, 0)].has_next is None and by_page[(5, 0)].next_cursor is None
    assert by_page[(9, 0)].updated_at_text == "2024-01-30T10:00:00.1234567"


def test_resume_after_stop_commits_each_crawl_once(spark, pages, scratch_dir):
    target = f"{scratch_dir}/assets"
    assert ingest.read_ingested(spark, target, ASSET_FEED).count() == 0
    # A load that stopped after its rows were written and before they were logged.
    rows, _ = ingest.load_crawls(pages, ASSET_FEED)
    sinks.append_snapshots(rows.withColumn("load_id", F.lit("stopped")), target)
    assert ingest.read_ingested(spark, target, ASSET_FEED).count() == 0

    def run(some) -> dict:
        return {r.run_id: r.reason for r in ingest.run_ingest(some, ASSET_FEED, target).collect()}

    assert run(pages.where("run_id = 1")) == {1: None}
    rest = run(pages)
    assert {k for k, reason in rest.items() if reason is None} == {2, 8} and 1 not in rest
    assert run(pages) == {}
    stored = ingest.read_ingested(spark, target, ASSET_FEED)
    cols = ["run_id", "start", "position", "asset_id", "price", "updated_at", "snapshot_id"]
    assert sorted(stored.select(cols).collect()) == sorted(rows.select(cols).collect())
    assert {r.run_id: r.reason for r in ingest.read_quarantine(spark, target).collect()} == {k: v for k, v in rest.items() if v}
    assert all(name.startswith("snapshot_date=") for name in sinks.list_subdirs(spark, target))


def test_a_later_fetch_replaces_removes_or_loads_a_crawl(spark, pages, scratch_dir):
    target = f"{scratch_dir}/assets"
    ingest.run_ingest(pages, ASSET_FEED, target)
    # Fetched again: crawl 2 now fails, crawl 8 has another record, crawl 7 is repaired.
    later = [(2, "<html>"), (8, body([record("NEW")], "")), (7, body([record("KKK")], ""))]
    again = spark.createDataFrame(
        [(900 + i, run, dt.datetime(2024, 1, 30, 9, 5), "0", dt.datetime(2024, 2, 1), text) for i, (run, text) in enumerate(later)], schemas.PAGES
    )
    ingest.run_ingest(pages.unionByName(again), ASSET_FEED, target)
    found = {(r.run_id, r.asset_id) for r in ingest.read_ingested(spark, target, ASSET_FEED).collect()}
    assert {f for f in found if f[0] != 1} == {(8, "NEW"), (7, "KKK")}
    whole, _ = ingest.load_crawls(pages.unionByName(again), ASSET_FEED)
    assert found == {(r.run_id, r.asset_id) for r in whole.collect()}


def test_market_rows_carry_the_crawl_label(spark):
    rec = {
        "exchange_id": "X", "symbol": "AAA-USD", "base_asset": "AAA", "quote_asset": "USD", "price_unconverted": 100,
        "price": 100, "change_24h": -1, "spread": 0.25, "volume_24h": 900, "status": "recent",
        "created_at": "2023-12-01T08:15:30", "updated_at": "2024-01-30T09:00:10.123456",
    }
    df = pages_df(spark, [(1, "0", 0, json.dumps({"markets": [rec], "next": ""}))])
    rows, failed = ingest.load_crawls(df, MARKET_FEED)
    (row,) = rows.collect()
    assert row.hour_minute == "09:05" and row.price == 100.0 and failed.count() == 0


def test_inventory_helpers(spark):
    from quotewise.functions.predicates import for_pair, with_prior_price
    from quotewise.operators.snapshots import snapshot_count, union_snapshots

    # Made-up market rows for the test.
    rows = spark.createDataFrame(
        [("X", "AAA", 10.0, -1.0), ("x", "AAA", 11.0, 1.0), ("X", "AAA ", 12.0, 0.0)],
        "exchange_id string, base_asset string, price double, change_24h double",
    )
    assert [r.price for r in for_pair(rows, "X", "AAA").collect()] == [10.0]
    assert with_prior_price(rows, "24h").where("price_24h_ago = 11.0").count() == 1
    both = union_snapshots([rows, rows.drop("change_24h")], rows.schema)
    assert snapshot_count(both).first()["n"] == 6 and both.where("change_24h IS NULL").count() == 3


def test_interrupted_swap_is_recovered(spark, scratch_dir):
    from quotewise.plans import maintenance

    table = f"{scratch_dir}/current"
    # Made-up asset rows for the test.
    first = spark.createDataFrame(
        [(1, "AAA", "A", 1.0, 0.0, 0.0, "recent", dt.datetime(2024, 1, 1))],
        "snapshot_id long, asset_id string, name string, price double, change_1h double, change_24h double, "
        "status string, updated_at timestamp",
    )
    maintenance.upsert_current_assets(spark, table, first)
    # A stop between the two renames of a swap: only the retired version is left.
    assert sinks.rename(spark, table, f"{table}.replaced-{uuid.uuid4().hex}")
    later = first.withColumn("snapshot_id", F.lit(2).cast("long")).withColumn("asset_id", F.lit("BBB"))
    maintenance.upsert_current_assets(spark, table, later)
    got = sorted((r.asset_id, r.snapshot_id) for r in spark.read.parquet(table).collect())
    # The restored version keeps AAA; without recovery only BBB would remain.
    assert got == [("AAA", 1), ("BBB", 2)]
    assert sinks.recover_table(spark, table) is False


def test_compaction_replaces_the_table_at_once(spark, scratch_dir):
    from quotewise.plans import maintenance
    from quotewise.sources import schemas as sch
    from quotewise.sources import versions

    # Made-up snapshots for the test: copies only on 2024-01-02.
    def snap(sid, day):
        ts = dt.datetime(2024, 1, day, 12)
        return (sid, "AAA", "A", 1.0, 1.0, 0.0, 0.0, 0.0, "recent", ts, ts)

    def stored():
        return sorted(r.snapshot_id for r in maintenance.read_snapshot_table(spark, path).collect())

    rows = [snap(1, 1), snap(2, 2), snap(2, 2), snap(3, 2), snap(4, 3)]
    path = f"{scratch_dir}/assets"
    sinks.append_snapshots(spark.createDataFrame(rows, sch.ASSETS), path)
    before = maintenance.read_snapshot_table(spark, path)
    assert maintenance.compact_snapshots(spark, path) is True
    assert stored() == [1, 2, 3, 4]
    assert before.count() == 5  # a reader that began earlier still finds its files
    assert maintenance.compact_snapshots(spark, path) is False
    # A rewrite that stopped before its end leaves a folder without _SUCCESS.
    current = versions.current_path(spark, path)
    part = spark.createDataFrame([snap(9, 1)], sch.ASSETS)
    sinks.write_by_date(part, current[:-1] + "2", "error", **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    assert versions.current_path(spark, path) == current and stored() == [1, 2, 3, 4]
    # Rows appended later can be compacted again, in a third folder.
    sinks.append_snapshots(spark.createDataFrame([snap(4, 3), snap(5, 3)], sch.ASSETS), current)
    assert maintenance.compact_snapshots(spark, path) is True
    assert stored() == [1, 2, 3, 4, 5] and versions.current_path(spark, path).endswith("v3")


def test_a_body_is_one_json_object_and_nothing_else(spark):
    """Bodies made up for this test: a good page, then the same with text around it."""
    good = '{"assets": [{"asset_id": "AB", "price": 1}], "next": ""}'
    bodies = [good, f" {good}\n", good + '{"assets": 1}', good + " junk }", good[:-1], f"[{good}]", f"{good}, {good}", good + "]", "{}", "", "x" + good]
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string")
    found = decode_pages(pages, ASSET_FEED).where("page.assets is not null").select("page_id").collect()
    assert sorted(r.page_id for r in found) == [0, 1]


def test_bodies_with_line_breaks_decode_without_a_character_class_for_all(spark):
    """Bodies made up for this test: line breaks around and inside the object, and no body at all."""
    good = '{"assets": [{"asset_id": "AB 🚀"}],\n\r\n "next": "5"}'
    bodies = [good, f"\n\t{good}\r\n\n", f"{good}\n{good}", good[1:], good[:-1] + "\n", "\n", None]
    decoded = decode_pages(spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string"), ASSET_FEED)
    assert r"[\s\S]" not in decoded._jdf.queryExecution().optimizedPlan().toString()
    assert {r.page_id: r.page and r.page.next for r in decoded.collect()} == {0: "5", 1: "5"} | dict.fromkeys(range(2, 7))


def test_records_come_from_one_decoding_of_each_body(spark):
    """Bodies made up for this test: two records, then an empty array, no array, an error page and no body."""
    bodies = ['{"assets": [{"asset_id": "A"}, {}], "next": "5"}', '{"assets": []}', '{"assets": null}', '{"next": "5"}', "<html>", None]
    records = explode_asset_pages(spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string"))
    for used in (records, records.select("page_id", "record.asset_id")):
        assert used._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert sorted((r.page_id, r.position, r.record.asset_id, r.has_next) for r in records.collect()) == [(0, 0, "A", True), (0, 1, None, True)]


def test_bodies_are_not_shuffled_or_sorted(spark, pages):
    """Few crawls hold all pages, so work dealt out by crawl would not spread."""
    counted = ingest.counted_fetches(pages)
    plan = counted._jdf.queryExecution().optimizedPlan().toString() + counted._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Sort" not in plan and "hashpartitioning" not in plan
    assert counted.count() == pages.select("run_id", "start").distinct().count()


def test_finished_crawls_are_found_where_bodies_are_read(spark, pages):
    finished = finished_crawls(pages, ASSET_FEED)
    plan = finished._jdf.queryExecution().optimizedPlan().toString() + finished._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Sort" not in plan
    assert finished.count() > 0


def test_a_fetch_stored_twice_counts_once(spark, pages):
    once, _ = ingest.load_crawls(pages, ASSET_FEED)
    twice, _ = ingest.load_crawls(pages.unionByName(pages), ASSET_FEED)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    assert ingest.crawl_verdicts(pages.unionByName(pages), ASSET_FEED).exceptAll(ingest.crawl_verdicts(pages, ASSET_FEED)).isEmpty()
