"""Learning jobs: held-out quality on the shared tables, and clusters on
series built by the test."""

import datetime as dt
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from quotewise.functions.timeutil import utc_midnight
from quotewise.plans import models
from quotewise.sources import schemas
from quotewise.sources.tables import read_assets
from tests.conftest import data_root


def test_drop_classifier_ranks_held_out_days(spark):
    assets = read_assets(spark, str(data_root() / "sf0.01"))
    out = models.drop_classifier(assets)
    labels = models.with_drop_label(models.snapshot_features(assets))
    scored = out.join(labels.select("snapshot_id", "label", "updated_at"), "snapshot_id")
    assert out.count() == scored.count() == out.select("snapshot_id").distinct().count()
    lo, hi = scored.agg(F.min("updated_at"), F.max("updated_at")).first()
    assert lo >= dt.datetime(2024, 1, 26) and hi < dt.datetime(2024, 1, 30)
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    assert auc >= 0.65


def test_price_forecast_is_no_worse_than_last_price(spark):
    assets = read_assets(spark, str(data_root() / "sf0.01"))
    feats = models.with_next_price(models.snapshot_features(assets)).where(F.col("next_price").isNotNull())
    cut = utc_midnight(dt.date(2024, 1, 26))
    model = models.price_forecaster(feats.where(F.col("updated_at") < cut))
    held = models.forecast_next(model, feats.where(F.col("updated_at") >= cut))
    err = held.select(
        F.avg(F.abs(F.col("predicted_price") - F.col("next_price")) / F.col("next_price")).alias("model"),
        F.avg(F.abs(F.col("price") - F.col("next_price")) / F.col("next_price")).alias("naive"),
    ).first()
    assert math.isfinite(err["model"]) and err["model"] <= 1.05 * err["naive"]


def test_latest_forecast_one_row_per_asset(spark):
    assets = read_assets(spark, str(data_root() / "sf0.01"))
    out = models.next_run_price_forecast(assets)
    n_assets = assets.where(F.col("asset_id").isNotNull() & (F.col("price") > 0) & F.col("updated_at").isNotNull()).select("asset_id").distinct().count()
    assert out.count() == out.select("asset_id").distinct().count() == n_assets
    assert out.where(F.col("predicted_price").isNull() | (F.col("predicted_price") <= 0)).count() == 0


def test_clusters_group_series_of_the_same_shape(spark):
    # Made-up hourly prices: four assets follow one zigzag and four the
    # opposite one, each at its own price level and amplitude.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows, sid = [], 0
    for a in range(8):
        level, amp, sign = 10.0 * (a + 1), 0.01 * (1 + a % 4), 1 if a < 4 else -1
        price = level
        for h in range(48):
            price *= math.exp(sign * amp * (1 if (h // 3) % 2 == 0 else -1))
            sid += 1
            rows.append((sid, f"S{a}", None, price, 1.0, 0.0, 0.0, 0.0, "recent", t0, t0 + dt.timedelta(hours=h, minutes=5)))
    assets = spark.createDataFrame(rows, schemas.ASSETS)
    got = {r.asset_id: r.cluster for r in models.asset_return_clusters(assets, k=2).collect()}
    assert len({got[f"S{a}"] for a in range(4)}) == 1
    assert len({got[f"S{a}"] for a in range(4, 8)}) == 1
    assert got["S0"] != got["S4"]


def test_profiles_hold_only_the_hours_with_a_return(spark):
    # Made-up prices: three hours in a row, and one 5000 hours later.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (i, "AAA", None, price, 1.0, 0.0, 0.0, 0.0, "recent", t0, t0 + dt.timedelta(hours=h))
        for i, (h, price) in enumerate([(0, 1.0), (1, 2.0), (2, 1.0), (5000, 3.0)])
    ]
    (row,) = models.hourly_return_profiles(spark.createDataFrame(rows, schemas.ASSETS)).collect()
    assert (row.n_hours, row.features.size, list(row.features.indices)) == (3, 5000, [0, 1, 4999])
    assert abs(sum(row.features.values)) < 1e-9 and abs(sum(row.features.values**2) - 3) < 1e-9
