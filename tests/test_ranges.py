"""Sweeps over ordered rows, with keys cut into many small pieces."""

import numpy as np
import pytest

from quotewise.operators.ranges import count_above, late_and_high, match_ranges
from quotewise.plans import alerts, result_sql, trading
from quotewise.sources.tables import read_assets, read_holdings, read_markets, read_trades, read_watchlist
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.mark.parametrize("n", [1, 2, 7, 64, 300])
def test_late_and_high(n):
    r = np.random.default_rng(n)
    order, value = np.sort(r.integers(0, n, n)), r.integers(0, 9, n).astype(float)
    since, least = r.integers(-1, n + 2, 200), r.integers(-1, 10, 200).astype(float)
    count, first = late_and_high(order, value, since, least)
    for i in range(200):
        met = np.flatnonzero((order >= since[i]) & (value > least[i]))
        assert (count[i], first[i]) == (len(met), met[0] if len(met) else -1)


@pytest.mark.parametrize("every", [2, 20, 10_000])
def test_count_above_with_a_hot_key(spark, every):
    r = np.random.default_rng(1)
    rows = [("hot" if r.random() < 0.8 else "cold", int(r.integers(0, 200)), i, float(r.integers(0, 12))) for i in range(600)]
    probes = [("hot" if i % 5 else "cold" if i % 2 else "none", i, int(r.integers(-5, 210)), float(r.integers(-1, 13))) for i in range(150)]
    got = count_above(
        spark.createDataFrame(rows, "k string, t long, id long, v double").selectExpr("k", "timestamp_seconds(t) t", "id", "v"),
        spark.createDataFrame(probes, "k string, p long, t long, v double").selectExpr("k", "p", "timestamp_seconds(t) since", "v least"),
        ["k"], "t", "id", "v", "p", "since", "least", every,
    ).selectExpr("p", "n", "unix_seconds(first_at)", "first_id")
    want = set()
    for k, p, since, least in probes:
        met = sorted((t, i) for key, t, i, v in rows if key == k and t >= since and v > least)
        if met:
            want.add((p, len(met), *met[0]))
    assert {tuple(x) for x in got.collect()} == want


@pytest.mark.parametrize("every", [2, 10_000])
def test_match_ranges(spark, every):
    r = np.random.default_rng(3)
    sides = []
    for n, longest in ((300, 9), (200, 20)):
        ends = {k: np.cumsum(r.integers(1, longest, n if k == "hot" else 5)).tolist() for k in ("hot", "cold")}
        sides.append([(k, i, e) for k, some in ends.items() for i, e in enumerate(some)])
    left, right = (spark.createDataFrame(s, "k string, i long, upto long") for s in sides)
    got = {tuple(x) for x in match_ranges(left, right, ["k"], "upto", every).selectExpr("k", "left.i", "right.i", "amount").collect()}
    start = [{(k, i): upto for k, i, upto in s} for s in sides]
    want = set()
    for k, i, a1 in sides[0]:
        for k2, j, b1 in sides[1]:
            shared = min(a1, b1) - max(start[0].get((k, i - 1), 0), start[1].get((k, j - 1), 0))
            if k == k2 and shared > 0:
                want.add((k, i, j, shared))
    assert got == want


@pytest.mark.parametrize("every", [3, 40])
def test_reports_do_not_depend_on_the_cuts(spark, every):
    folder = str(data_root() / "odd")
    trades, holdings = read_trades(spark, folder), read_holdings(spark, folder)
    found = {
        "realized_gains": trading.realized_gains(trades, holdings, every),
        "open_positions": trading.open_positions(trades, holdings, read_markets(spark, folder), every=every),
        "watchlist_alerts": alerts.watchlist_alerts(read_watchlist(spark, folder), read_assets(spark, folder), every),
    }
    for name, rows in found.items():
        assert_same_rows(rows, folder, result_sql(name), rel=1e-7)


def test_first_in_first_out(spark):
    """Trades of one holding, made up for this test: 5 and 3 coins bought, 6 sold,
    4 sold of which 2 are missing, then 1 bought that fills no gap."""
    moves = [(1, 5, 10.0), (2, 3, 20.0), (3, -6, 30.0), (4, -4, None), (5, 1, 5.0)]
    trades = spark.createDataFrame([(i, 7, q * 10**8, p, i) for i, q, p in moves], "trade_id long, holding_id long, quantity_e8 long, price double, at long")
    trades = trades.selectExpr("trade_id", "holding_id", "quantity_e8", "price", "timestamp_seconds(at) traded_at")
    holdings = spark.createDataFrame([(7, 70, "EX", "AB")], "holding_id long, customer_id long, exchange_id string, asset_id string")
    rows = trading.realized_gains(trades, holdings).selectExpr("sale_id", "purchase_id", "quantity_e8 / 100000000", "proceeds", "cost").collect()
    assert {tuple(r) for r in rows} == {(3, 1, 5, 150, 50), (3, 2, 1, 30, 20), (4, 2, 2, None, 40), (4, None, 2, None, None)}
