"""Physical plans: filters reach the scan, only needed columns are read,
newest-row filters limit rows before the shuffle, no Python runs on the row
path of the SQL-style jobs, and scans do not grow with the holdings."""

import pytest

from quotewise.plans import  portfolio, screens
from quotewise.sources.schemas import ASSETS
from quotewise.sources.sinks import append_snapshots
from quotewise.sources.tables import read_assets, read_holdings, read_markets
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def market_scans(plan: str) -> int:
    return plan.count("markets.parquet")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_and_columns_pruned(spark):
    plan = executed_plan(screens.assets_drop_24h(read_assets(spark, str(data_root() / "sf0.01"))))
    assert "GreaterThanOrEqual(updated_at," in plan
    read_schema = plan[plan.index("ReadSchema") :].split("\n")[0]
    for unused in ("name", "status", "volume_24h", "change_7d", "created_at"):
        assert unused not in read_schema
    # The newest-row filter is limited inside each partition before the shuffle.
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "job",
    [
        screens.assets_above_price_job,
        screens.watchlist_at_worst_decline_job,
        portfolio.portfolio_allocation_job,
        portfolio.portfolio_value_series_job,
        portfolio.portfolio_top_loser_series_job,
    ],
)
def test_no_python_on_the_row_path(spark, job):
    plan = executed_plan(job(spark, str(data_root() / "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_market_scans_do_not_grow_with_holdings(spark):
    d = str(data_root() / "sf0.01")
    markets, holdings = read_markets(spark, d), read_holdings(spark, d)
    more = holdings.unionByName(holdings).unionByName(holdings)
    for report in (portfolio.portfolio_value_series, portfolio.portfolio_top_gainer_series):
        few = executed_plan(report(markets, holdings))
        many = executed_plan(report(markets, more))
        assert market_scans(few) > 0 and market_scans(few) == market_scans(many)
