"""Values at which rounding, tiny weights or odd text once changed a result."""

import datetime as dt

from pyspark.sql import functions as F
from quotewise.operators.sequence import ewma
from quotewise.plans.portfolio import holdings_unmatched
from quotewise.sources.schemas import ASSETS


def test_small_alpha_carries_the_average_over_many_chunks(spark):
    rows = spark.range(1, 501).select(F.lit("a").alias("k"), F.col("id").alias("seq"), (F.col("id") % 7 + F.col("id")).cast("double").alias("v"))
    got = {r.seq: r.e for r in ewma(rows, ["k"], "seq", "v", 0.001, "e", most_rows=40).collect()}
    e = None
    for i in range(1, 501):
        v = i % 7 + i
        e = v if e is None else 0.001 * v + 0.999 * e
        assert abs(got[i] - e) < 1e-9 * abs(e)


def test_tab_around_a_key_is_white_space(spark):
    markets = spark.createDataFrame([("EX", "AB")], "exchange_id string, base_asset string")
    holdings = spark.createDataFrame([(1, 1, "EX", "ab\t"), (2, 1, "EX", "zz")], "holding_id long, customer_id long, exchange_id string, asset_id string")
    assert {r.holding_id: r.reason for r in holdings_unmatched(markets, holdings).collect()} == {1: "case_or_space", 2: "no_market"}
