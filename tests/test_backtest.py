"""The trading rule against a plain replay, on prices made up for the test."""

import datetime as dt
import random

from quotewise.operators import sequence
from quotewise.plans.backtest import drop_buying_backtest


def _replay(rows, hold):
    out = []
    for asset in {r[1] for r in rows}:
        held = None
        for sid, _, price, change, at in sorted((r for r in rows if r[1] == asset), key=lambda r: (r[4], r[0])):
            if held and at >= held[1] + hold:
                out.append((held[0], sid))
                held = None
            elif not held and change is not None and change < 0 and -change / (price - change) > 0.1:
                held = (sid, at)
        if held:
            out.append((held[0], None))
    return sorted(out, key=str)


def test_purchases_match_a_replay_of_a_busy_asset(spark, monkeypatch):
    monkeypatch.setattr(sequence, "BUCKET_ROWS", 50)  # cut the busy asset into many pieces
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for sid in rng.sample(range(10_000), 1_500):
        asset = rng.choice(["AAA", "AAA", "AAA", "BBB", "CCC"])
        at = start + dt.timedelta(minutes=rng.randrange(4_000))  # many share their time
        rows.append((sid, asset, 10.0, rng.choice([None, 1.0, -1.0, -2.0, -5.0]), at))
    rows.append((20_000, "DDD", 10.0, -5.0, start))
    assets = spark.createDataFrame([*rows, *rows[:50]], "snapshot_id long, asset_id string, price double, change_24h double, updated_at timestamp")
    for minutes in (1, 90):
        hold = dt.timedelta(minutes=minutes)
        got = [(r.bought_snapshot_id, r.sold_snapshot_id) for r in drop_buying_backtest(assets, 0.1, hold).collect()]
        assert sorted(got, key=str) == _replay(rows, hold)
