"""Learning jobs over the snapshot history, built on Spark ML.

Features of a snapshot use only values known at its ``updated_at``: the
feed's own change fields scaled by price, log volume, and log returns to
the asset's earlier snapshots. Sequences come from
:mod:`quotewise.operators.sequence`, so no asset is gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.predicates import is_finite
from quotewise.functions.timeutil import MICROS_PER_HOUR, minus_hours, utc_midnight
from quotewise.operators.sequence import forward_range_min, over_chunks, with_following
from quotewise.plans.analytics import KEY, hourly_returns, price_sequence
from quotewise.sources.sinks import work_root
from quotewise.sources.tables import read_assets

FEATURES = ["rel_change_1h", "rel_change_24h", "rel_change_7d", "log_volume", "ret_1", "ret_3", "ret_6", "vol_6", "hour"]
TRAIN_BEFORE = dt.date(2024, 1, 26)
SCORE_FROM = dt.date(2024, 1, 26)
SCORE_UNTIL = dt.date(2024, 1, 30)


def _zero_if_missing(c: Column) -> Column:
    return F.when(is_finite(c), c).otherwise(F.lit(0.0))


def snapshot_features(assets: DataFrame) -> DataFrame:
    """One row per distinct snapshot (finite price above 0) with ``seq`` and
    the feature columns, each from values at or before the snapshot."""
    seq = price_sequence(assets)

    def compute(rows: DataFrame, w) -> DataFrame:
        price = F.col("price")
        rows = rows.withColumn("ret_1", F.log(price / F.lag("price", 1).over(w)))
        rows = rows.withColumn("ret_3", F.log(price / F.lag("price", 3).over(w)))
        rows = rows.withColumn("ret_6", F.log(price / F.lag("price", 6).over(w)))
        return rows.withColumn("vol_6", F.stddev_samp("ret_1").over(w.rowsBetween(-5, 0)))

    feats = over_chunks(seq, KEY, "seq", 12, compute)
    price = F.col("price")
    return feats.select(
        "snapshot_id",
        "asset_id",
        "updated_at",
        "price",
        "seq",
        _zero_if_missing(F.col("change_1h") / price).alias("rel_change_1h"),
        _zero_if_missing(F.col("change_24h") / price).alias("rel_change_24h"),
        _zero_if_missing(F.col("change_7d") / price).alias("rel_change_7d"),
        _zero_if_missing(F.log1p(F.greatest(F.col("volume_24h"), F.lit(0.0)))).alias("log_volume"),
        _zero_if_missing(F.col("ret_1")).alias("ret_1"),
        _zero_if_missing(F.col("ret_3")).alias("ret_3"),
        _zero_if_missing(F.col("ret_6")).alias("ret_6"),
        _zero_if_missing(F.col("vol_6")).alias("vol_6"),
        F.pmod(F.floor(F.unix_micros("updated_at") / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("double").alias("hour"),
    )


def with_drop_label(features: DataFrame, fall: float = 0.1, horizon_hours: int = 24) -> DataFrame:
    """``label`` 1.0 when a later snapshot of the asset within the horizon is
    priced below ``(1 - fall)`` times this one, else 0.0."""
    ahead = forward_range_min(features, KEY, "updated_at", "price", horizon_hours * MICROS_PER_HOUR, "_future_min")
    return ahead.withColumn(
        "label", F.when(F.col("_future_min") < F.col("price") * F.lit(1.0 - fall), 1.0).otherwise(0.0)
    ).drop("_future_min")


def drop_classifier_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=60, maxDepth=4, stepSize=0.1, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def drop_classifier(
    assets: DataFrame, train_before=TRAIN_BEFORE, score_from=SCORE_FROM, score_until=SCORE_UNTIL
) -> DataFrame:
    """Probability that a snapshot is followed by a fall of more than 10%
    within 24 hours, scored for snapshots dated ``score_from`` up to (not
    including) ``score_until``. It learns from snapshots whose 24 hours end
    before ``train_before``, so no label looks into the scored days."""
    work_root(assets.sparkSession)
    # Written to the checkpoint folder: training passes over it many times,
    # and a lost executor then recomputes from the table, not the lineage.
    labelled = with_drop_label(snapshot_features(assets)).checkpoint()
    train = labelled.where(F.col("updated_at") < minus_hours(utc_midnight(train_before), 24))
    model = drop_classifier_model(train)
    held_out = labelled.where(
        (F.col("updated_at") >= utc_midnight(score_from)) & (F.col("updated_at") < utc_midnight(score_until))
    )
    scored = model.transform(held_out)
    return scored.select("snapshot_id", "asset_id", vector_to_array("probability")[1].alias("probability"))


def with_next_price(features: DataFrame) -> DataFrame:
    """Add ``next_price``, the price of the asset's following snapshot."""
    return with_following(features, KEY, "seq", ["price"])


def price_forecaster(known: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Ridge regression of the log return to the next snapshot.

    Snapshot prices behave close to a random walk, so the model is kept
    linear and shrunk: it can use the weak reversal after a move without
    fitting noise, and falls back towards "no change" where nothing helps.
    """
    train = known.withColumn("label", F.log(F.col("next_price") / F.col("price")))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    ridge = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[assembler, ridge]).fit(train)


def forecast_next(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``predicted_price`` of the snapshot following each row."""
    return model.transform(rows).withColumn("predicted_price", F.col("price") * F.exp("prediction"))


def next_run_price_forecast(assets: DataFrame, reg: float = 0.01) -> DataFrame:
    """Each asset's predicted price at its next snapshot.

    The model learns from every snapshot whose next snapshot is stored and
    is applied to each asset's newest snapshot.
    """
    work_root(assets.sparkSession)
    feats = with_next_price(snapshot_features(assets)).checkpoint()
    model = price_forecaster(feats.where(F.col("next_price").isNotNull()), reg)
    latest = feats.where(F.col("next_price").isNull())
    return forecast_next(model, latest).select(
        "asset_id",
        F.col("updated_at").alias("last_updated_at"),
        F.col("price").alias("last_price"),
        "predicted_price",
    )


def hourly_return_profiles(assets: DataFrame) -> DataFrame:
    """Per asset, its standardised hourly close-to-close returns on the hour
    grid of the table's span, as a sparse vector (missing hours are 0).

    The grid has one slot per hour of the span, but a vector only holds the
    hours in which the asset has a return.
    """
    work_root(assets.sparkSession)
    hour = F.floor(F.unix_micros("hour_start") / F.lit(MICROS_PER_HOUR))
    # One row per asset, written once: the clustering passes over it many times.
    series = hourly_returns(assets).groupBy("asset_id").agg(
        F.count("*").alias("n_hours"),
        F.avg("ret").alias("_m"),
        F.stddev_pop("ret").alias("_s"),
        F.array_sort(F.collect_list(F.struct(hour.alias("h"), "ret"))).alias("_rets"),
    ).checkpoint()
    # The span of the table is two values: read them with one small aggregate.
    span = series.agg(F.min(F.col("_rets")[0]["h"]).alias("lo"), F.max(F.element_at("_rets", -1)["h"]).alias("hi")).first()
    if span["lo"] is None:
        return assets.sparkSession.createDataFrame([], "asset_id string, n_hours long").withColumn("features", array_to_vector(F.array(F.lit(0.0))))
    lo, n_slots = span["lo"], span["hi"] - span["lo"] + 1
    vector = F.udf(lambda slots, values: Vectors.sparse(n_slots, slots, values), VectorUDT())
    slots = F.transform("_rets", lambda r: (r["h"] - F.lit(lo)).cast("int"))
    z = F.transform("_rets", lambda r: F.when(F.col("_s") > 0, (r["ret"] - F.col("_m")) / F.col("_s")).otherwise(F.lit(0.0)))
    return series.select("asset_id", "n_hours", vector(slots, z).alias("features"))


def asset_return_clusters(assets: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Clusters of assets whose standardised hourly return series move alike
    (k-means on the profiles of :func:`hourly_return_profiles`)."""
    profiles = hourly_return_profiles(assets)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    return model.transform(profiles).select("asset_id", F.col("cluster").cast("int").alias("cluster"), "n_hours")


def drop_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_classifier(read_assets(spark, data_dir))


def next_run_price_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_run_price_forecast(read_assets(spark, data_dir))


def asset_return_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return asset_return_clusters(read_assets(spark, data_dir))
