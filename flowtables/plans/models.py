"""Learned jobs over the catalog and the tick stream.

Each job trains a Spark ML pipeline on the rows its purpose names, saves the
fitted model under a fresh folder of the shared scratch root (so later runs
can load it for scoring), and returns the scored rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtables.operators import learning, series
from flowtables.plans.ticks import accepted_ticks
from flowtables.session import new_run_folder
from flowtables.sources import tables


def _holdout(product_id: str = "product_id") -> F.Column:
    """Evaluation rows: product ids divisible by 5; the rest train."""
    return F.pmod(F.col(product_id), F.lit(5)) == 0


def description_category_classifier(spark: SparkSession, folder: str,
                                    model_path: str | None = None) -> DataFrame:
    """Predict individual_category from the description for held-out products."""
    p = tables.products(spark, folder).select("product_id", "description", "individual_category")
    train = p.where(~_holdout()).checkpoint()
    model = learning.fit_text_classifier(train, "description", "individual_category",
                                         "predicted_category")
    path = model_path or new_run_folder(spark, "description_category_model")
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(p.where(_holdout()).select("product_id", "description"))
    return scored.select("product_id", "predicted_category")


def discount_share():
    """Share of the list price taken off; 0 without a discount or a list price."""
    return F.coalesce(1.0 - F.try_divide("discount_price", "original_price"), F.lit(0.0))


def rating_features(products: DataFrame) -> DataFrame:
    """Model inputs from catalog columns (no id, reviews, description or rating)."""
    disc = F.col("discount_price").isNotNull()
    return products.select(
        "product_id", "ratings",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in
          ("brand_name", "category", "individual_category", "category_by_gender")],
        F.log1p(F.col("original_price").cast("double")).alias("log_price"),
        F.when(disc, F.log1p(F.col("discount_price").cast("double"))).otherwise(F.lit(0.0)).alias("log_disc"),
        disc.cast("double").alias("has_discount"),
        discount_share().alias("disc_share"),
        learning.offer_percent("discount_offer").alias("offer_pct"),
        learning.offer_rupees("discount_offer").alias("offer_rs"),
        F.col("discount_offer").isNotNull().cast("double").alias("has_offer"))


def rating_prediction(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Predict every product's mean rating, learned from rated training products."""
    feats = rating_features(tables.products(spark, folder))
    train = (feats.where(F.col("ratings").isNotNull() & ~_holdout())
             .withColumn("__label", F.col("ratings")).checkpoint())
    pipe = learning.rating_regressor(
        ["brand_name", "category", "individual_category", "category_by_gender"],
        ["log_price", "log_disc", "has_discount", "disc_share", "offer_pct", "offer_rs", "has_offer"])
    model = pipe.fit(train)
    path = model_path or new_run_folder(spark, "rating_model")
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(feats)
    return scored.select("product_id", F.least(F.greatest(F.col("__pred"), F.lit(1.0)), F.lit(5.0))
                         .alias("predicted_rating"))


def product_price_segments(spark: SparkSession, folder: str, k: int = 6,
                           model_path: str | None = None) -> DataFrame:
    """Cluster products into ``k`` segments by list price and discount depth."""
    p = tables.products(spark, folder).select("product_id", "original_price", "discount_price")
    f = p.select("product_id", "original_price",
                 F.log1p(F.col("original_price").cast("double")).alias("log_price"),
                 discount_share().alias("discount_share"))
    model = learning.price_segmenter(["log_price", "discount_share"], k).fit(f)
    path = model_path or new_run_folder(spark, "price_segment_model")
    model.write().overwrite().save(path)
    return PipelineModel.load(path).transform(f).select(
        "product_id", F.col("segment").cast("int"), "original_price", "discount_share")


def tick_returns(ticks: DataFrame, lags: int = 3) -> DataFrame:
    """Per tick: its log return ``r0`` and the ``lags`` previous returns.

    The previous price comes from a balanced previous-row step (see
    ``series.with_previous``), so a symbol with a large share of ticks never
    sits in one task; earlier returns are found the same way. Before a
    symbol's first return, and next to a price of 0, they are unknown and set
    to 0 (the mean return).
    """
    hour = F.date_trunc("hour", "timestamp")
    t = series.with_previous(ticks, "symbol", ["timestamp", "message_id"], hour, ["stock_price"])
    t = t.withColumn("r0", F.log(F.try_divide("stock_price", "prev_stock_price"))).drop("prev_stock_price")
    for i in range(1, lags + 1):
        last = f"r{i - 1}"
        t = series.with_previous(t, "symbol", ["timestamp", "message_id"], hour, [last])
        t = t.withColumnRenamed(f"prev_{last}", f"r{i}")
    return t.fillna(0.0, [f"r{i}" for i in range(1, lags + 1)])


def tick_return_forecast(spark: SparkSession, folder: str, lags: int = 3,
                         model_path: str | None = None) -> DataFrame:
    """Forecast each tick's next return from its recent returns (linear AR model).

    Trains on ticks before the last UTC day, or on all if there is no other (predicting each return from the
    ones before it) and scores every tick: ``forecast`` is the predicted
    return of the symbol's next tick.
    """
    ticks = accepted_ticks(tables.tick_messages(spark, folder)).select(
        "symbol", "message_id", "timestamp", "stock_price")
    r = tick_returns(ticks, lags).checkpoint()
    train_cols = [f"r{i}" for i in range(1, lags + 1)]
    last_day = r.agg(F.max(F.to_date("timestamp"))).first()[0]
    known = r.dropna(subset=["r0"]).withColumn("__label", F.col("r0"))
    train = known.where(F.to_date("timestamp") < F.lit(last_day))
    if train.isEmpty():
        train = known  # the ticks span one day
    model = learning.return_forecaster(train_cols).fit(train)
    path = model_path or new_run_folder(spark, "return_model")
    model.write().overwrite().save(path)
    score_in = r.dropna(subset=["r0"]).select(
        "symbol", "message_id", "timestamp", "r0",
        *[F.col(f"r{i}").alias(f"r{i + 1}") for i in range(lags)])
    scored = PipelineModel.load(path).transform(score_in)
    return scored.select("symbol", "message_id", "timestamp", F.col("r0").alias("last_return"),
                         F.col("__pred").alias("forecast"))
