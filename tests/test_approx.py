"""Approximate jobs stay within their stated error of brute-force answers."""

import math

import pytest

from quotewise.plans import approx
from quotewise.sources.tables import read_assets
from tests.compare import duckdb_rows
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_symbols_within_error(spark, folder):
    d = str(data_root() / folder)
    got = {(r.quote_date, r.exchange_id): r.n_symbols_est for r in approx.approx_distinct_markets_per_exchange_job(spark, d).collect()}
    _, exact = duckdb_rows(
        d,
        "SELECT CAST(timezone('UTC', updated_at) AS DATE), exchange_id, count(DISTINCT symbol) FROM markets "
        "WHERE updated_at IS NOT NULL AND symbol IS NOT NULL GROUP BY 1, 2",
    )
    assert len(got) == len(exact)
    for day, ex, n in exact:
        est = got[(day, ex)]
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n), (day, ex, est, n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantile_ranks_within_error(spark, folder):
    d = str(data_root() / folder)
    got = {(r.asset_id, r.quote_date): r for r in approx.approx_price_quantiles_job(spark, d).collect()}
    _, groups = duckdb_rows(
        d,
        "SELECT asset_id, CAST(timezone('UTC', updated_at) AS DATE), list(price ORDER BY price) FROM "
        "(SELECT DISTINCT ON (snapshot_id) * FROM assets WHERE asset_id IS NOT NULL AND updated_at IS NOT NULL "
        "AND isfinite(price)) GROUP BY 1, 2",
    )
    assert len(got) == len(groups)
    for asset, day, prices in groups:
        row = got[(asset, day)]
        n = len(prices)
        assert row.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (asset, day, q)
