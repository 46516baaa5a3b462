"""Repair of hand-entered holdings, on entries made up for the test."""

from quotewise.plans import repair
from quotewise.sources.schemas import TABLES
from quotewise.sources.tables import read_table


def _rows(spark, name, columns, rows):
    empty = {f.name: None if f.nullable else 0 for f in TABLES[name]}
    return spark.createDataFrame([[{**empty, **dict(zip(columns, r))}[f.name] for f in TABLES[name]] for r in rows], TABLES[name])


def test_repaired_tables_need_no_second_repair(spark, scratch_dir):
    import datetime as dt

    pairs = [("X", "AAA"), ("x", "AAA"), ("Y", "BBB"), ("Y", "BBB"), (None, "CCC")]
    markets = spark.createDataFrame(pairs, "exchange_id string, base_asset string")
    entries = [
        (1, 7, "X", "AAA"), (2, 7, " X", "aaa "), (3, 7, "x", "AAA"), (4, 7, "Y", "bbb"), (5, 7, "y", "BBB"),
        (6, 8, "Y", "BBB"), (7, None, "Y", "BBB"), (8, None, "Y", "BBB"), (9, 7, "Z", "BBB"), (10, 7, "Z", "BBB"), (11, 7, None, "CCC"),
    ]
    holdings = _rows(spark, "holdings", ["holding_id", "customer_id", "exchange_id", "asset_id"], entries)
    now = dt.datetime(2024, 1, 1)
    sold = [(i, h, 5, now) for i, h in enumerate([1, 2, 2, 3, 5, 5, 9, 99])]
    trades = _rows(spark, "trades", ["trade_id", "holding_id", "quantity_e8", "traded_at"], sold)
    first = repair.write_repaired(holdings, trades, markets, f"{scratch_dir}/first")
    got = {r.holding_id: (r.exchange_id, r.asset_id, r.status, r.survivor_id) for r in first.collect()}
    assert got == {
        1: ("X", "AAA", "valid", 1), 2: ("X", "AAA", "corrected", 1), 3: ("x", "AAA", "valid", 3), 4: ("Y", "BBB", "corrected", 4),
        5: ("Y", "BBB", "corrected", 4), 6: ("Y", "BBB", "valid", 6), 7: ("Y", "BBB", "valid", 7), 8: ("Y", "BBB", "valid", 8),
        9: ("Z", "BBB", "unknown", 9), 10: ("Z", "BBB", "unknown", 10), 11: (None, "CCC", "unknown", 11),
    }
    kept = read_table(spark, f"{scratch_dir}/first", "holdings")
    moved = read_table(spark, f"{scratch_dir}/first", "trades")
    assert sorted(r.holding_id for r in kept.collect()) == [1, 3, 4, 6, 7, 8]
    assert sorted((r.trade_id, r.holding_id) for r in moved.collect()) == list(enumerate([1, 1, 1, 3, 4, 4, 9, 99]))
    second = repair.write_repaired(kept, moved, markets, f"{scratch_dir}/second")
    assert second.where("status <> 'valid' or holding_id <> survivor_id").isEmpty()
    assert read_table(spark, f"{scratch_dir}/second", "trades").exceptAll(moved).isEmpty()
