"""Screens and portfolio reports on a handful of made-up snapshots with known answers."""

import datetime as dt

import pytest

from quotewise.plans import portfolio, screens
from quotewise.sources.schemas import TABLES


def _time(text):
    return text and dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _table(spark, name, columns, rows):
    """Rows of a stored table; text columns that must be set get an empty text."""
    filled = []
    for row in rows:
        given = dict(zip(columns.split(), row))
        given["updated_at"] = _time(given.get("updated_at"))
        filled.append([given.get(f.name, None if f.nullable else "") for f in TABLES[name]])
    return spark.createDataFrame(filled, TABLES[name])


@pytest.fixture(scope="module")
def assets(spark):
    rows = [
        (1, "AAA", 70000.0, -1.0, -900.0, "2024-01-29T23:59:59.999"),  # the day before
        (2, "AAA", 60000.0, 5.0, 10.0, "2024-01-30T09:00:00.100"),  # superseded
        (3, "AAA", 51000.0, -100.0, -200.0, "2024-01-30T10:00:00.100"),
        (4, "BBB", 80.0, -20.0, -20.0, "2024-01-30T10:00:00.900"),
        (5, "BBB", 80.0, -20.0, -20.0, "2024-01-30T10:00:00.900"),  # tied newest row
        (6, "CCC", 90.0, -10.0, -10.0, "2024-01-30T10:00:01"),  # exactly 10%, the next second
        (7, "DDD", 50000.0, 1.0, 2.0, "2024-01-30T10:00:00.500"),  # exactly at the price limit
        (8, "EEE", 50.0, -50.0, -50.0, "2024-01-30T09:00:00.200"),  # a drop since recovered
        (9, "EEE", 100.0, 50.0, 0.0, "2024-01-30T10:00:00.200"),
        (10, "FFF", 40.0, 1.0, -10.0, "2024-01-31T00:00:00"),  # later days count
        (11, "GGG", -5.0, -5.0, -5.0, "2024-01-30T10:00:00.300"),  # earlier price is zero
        (12, "HHH", None, None, None, "2024-01-30T10:00:00.400"),
        (13, "III", 99999.0, -1.0, -1.0, None),
    ]
    return _table(spark, "assets", "snapshot_id asset_id price change_1h change_24h updated_at", rows)


MARKETS = [
    (1, "X", "AAA", "AAA-USD", 100.0, -1.0, "2024-01-30T09:00:10", "09:00"),
    (2, "X", "AAA", "AAA-USD", 110.0, 4.0, "2024-01-30T10:00:10", "10:00"),
    (3, "X", "AAA", "AAA-USDT", 111.0, 9.0, "2024-01-30T10:00:05", "10:00"),  # second market of the pair
    (4, "Y", "BBB", "BBB-USD", 20.0, -30.0, "2024-01-30T09:00:20", "09:00"),
    (5, "Y", "BBB", "BBB-USD", 18.0, -2.0, "2024-01-30T10:00:20", "10:00"),
    (6, "X", "CCC", "CCC-USD", 5.0, 4.0, "2024-01-30T10:00:30", "10:00"),  # ties with row 2
    (7, "Y", "AAA", "AAA-USD", 999.0, 50.0, "2024-01-30T10:00:40", "10:00"),  # held elsewhere
    (8, "X", "AAA", "AAA-USD", 1.0, -99.0, "2024-01-29T10:00:10", "10:00"),  # yesterday, same label
]


def _markets(spark, rows=MARKETS):
    return _table(spark, "markets", "snapshot_id exchange_id base_asset symbol price change_24h updated_at hour_minute", rows)


@pytest.fixture(scope="module")
def holdings(spark):
    rows = [(1, "X", "AAA"), (2, "Y", "BBB"), (3, "X", "CCC"), (4, "Y", "BBB"), (5, "Z", "ZZZ"), (6, None, "AAA")]
    return _table(spark, "holdings", "holding_id exchange_id asset_id", rows)


def test_screens(assets):
    assert [r.snapshot_id for r in screens.assets_above_price(assets).collect()] == [3]
    hourly = {r.snapshot_id: r.price_1h_ago for r in screens.assets_drop_1h(assets).collect()}
    assert hourly == {4: 100.0, 5: 100.0}
    daily = {r.snapshot_id: r.price_24h_ago for r in screens.assets_drop_24h(assets).collect()}
    assert daily == {4: 100.0, 5: 100.0, 10: 50.0}
    assert [tuple(r) for r in screens.widest_price_range(assets).collect()] == [("AAA", 9000.0)]
    worst = screens.worst_decliner_24h(assets).first()
    assert (worst.asset_id, worst.change_24h) == ("AAA", -200.0)


def test_watched_assets_in_the_second_of_the_worst_decline(assets):
    found = screens.watchlist_at_worst_decline(assets, watchlist=["BBB", "CCC", "DDD"]).collect()
    assert {r.asset_id for r in found} == {"BBB"} and {r.change_1h for r in found} == {-20.0}


def test_portfolio_reports(spark, holdings):
    markets = _markets(spark)
    slices = portfolio.portfolio_allocation(markets, holdings).collect()
    assert sorted((r.label, r.price) for r in slices) == [("X AAA", 110.0), ("X CCC", 5.0), ("Y BBB", 18.0), ("Y BBB", 18.0)]
    assert all(r.share == pytest.approx(r.price / 151) for r in slices)
    series = [(r.hour_minute, r.sum_price) for r in portfolio.portfolio_value_series(markets, holdings).collect()]
    assert series == [("09:00", 140.0), ("10:00", 262.0)]
    gainer = portfolio.portfolio_top_gainer_series(markets, holdings).collect()
    assert sorted(r.snapshot_id for r in gainer) == [1, 2, 3]
    assert all(r.updated_at_modified.second == 0 for r in gainer)
    loser = portfolio.portfolio_top_loser_series(markets, holdings).collect()
    assert sorted(r.snapshot_id for r in loser) == [4, 5]


def test_reports_without_a_mover_or_rows(spark, assets, holdings):
    unmoved = _markets(spark, [(*r[:5], c, *r[6:]) for r, c in zip(MARKETS[:3], (None, float("nan"), 0.0))])
    for report in (portfolio.portfolio_top_gainer_series, portfolio.portfolio_top_loser_series):
        assert report(unmoved, holdings).collect() == []
    nothing = assets.limit(0)
    for screen in (screens.assets_above_price, screens.assets_drop_1h, screens.worst_decliner_24h, screens.widest_price_range):
        assert screen(nothing).collect() == []
    assert portfolio.portfolio_value_series(_markets(spark, []), holdings).collect() == []
