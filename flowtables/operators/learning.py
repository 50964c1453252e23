"""Model building blocks on Spark ML: text classification, rating regression,
price segmentation and return forecasting.

Training and scoring are distributed Spark ML pipelines; fitted models are
saved with Spark ML's writer so a later run can load and score with them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (FeatureHasher, HashingTF, IndexToString, RegexTokenizer, SQLTransformer,
                                StandardScaler, StringIndexer, VectorAssembler)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_features(text_col: str, buckets: int = 1 << 16) -> list:
    """Stages: lower-cased white-space tokens plus position features (last
    word, last two words) -> term counts, hashed into ``buckets``. Every term
    counts, however rare; the model's size does not grow with the data.

    Tokens come from lower-casing and splitting at white-space runs, so case
    and extra spaces cannot change the features.
    """
    tok = RegexTokenizer(inputCol=text_col, outputCol="__tokens", pattern=r"\s+", toLowercase=True)
    pos = SQLTransformer(statement=(
        "SELECT *, concat(__tokens, array("
        "concat('^1 ', coalesce(try_element_at(__tokens, -1), '')), "
        "concat('^2 ', coalesce(try_element_at(__tokens, -2), ''), ' ', "
        "coalesce(try_element_at(__tokens, -1), '')))) AS __terms FROM __THIS__"))
    tf = HashingTF(inputCol="__terms", outputCol="__features", numFeatures=buckets)
    return [tok, pos, tf]


def fit_text_classifier(train: DataFrame, text_col: str, label_col: str, out: str) -> PipelineModel:
    """Fit text -> label; the returned model needs only ``text_col`` to score.

    Labels are indexed outside the pipeline, and the fitted pipeline ends with
    a stage mapping the numeric prediction back to a training label in ``out``.
    A multinomial naive Bayes model trains in one aggregation pass.
    """
    indexer = StringIndexer(inputCol=label_col, outputCol="__label", handleInvalid="skip").fit(train)
    labelled = indexer.transform(train)
    nb = NaiveBayes(featuresCol="__features", labelCol="__label", predictionCol="__pred",
                    smoothing=0.5, modelType="multinomial")
    fitted = Pipeline(stages=[*text_features(text_col), nb]).fit(labelled)
    back = IndexToString(inputCol="__pred", outputCol=out, labels=indexer.labels)
    return PipelineModel(stages=[*fitted.stages, back])


def offer_percent(col: str) -> F.Column:
    """The first 'NN%' in an offer text as a number; 0 when there is none."""
    pct = F.regexp_extract(F.col(col), r"([0-9]+)%", 1)
    return F.coalesce(F.nullif(pct, F.lit("")).try_cast("double"), F.lit(0.0))


def offer_rupees(col: str) -> F.Column:
    """The 'Rs. NNN' amount in an offer text; 0 when there is none."""
    amt = F.regexp_extract(F.col(col), r"Rs\.? ?([0-9]+)", 1)
    return F.coalesce(F.nullif(amt, F.lit("")).try_cast("double"), F.lit(0.0))


def rating_regressor(categorical: list[str], numeric: list[str], buckets: int = 1 << 14) -> Pipeline:
    """Categories hashed into ``buckets`` plus numeric features -> ridge-regularised linear regression (additive effects).

    The model's size does not grow with the number of brand spellings.
    """
    hashed = FeatureHasher(inputCols=categorical, outputCol="__hashed", numFeatures=buckets)
    vec = VectorAssembler(inputCols=["__hashed", *numeric], outputCol="__features", handleInvalid="keep")
    lr = LinearRegression(featuresCol="__features", labelCol="__label", predictionCol="__pred",
                          regParam=1e-3, elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[hashed, vec, lr])


def price_segmenter(features: list[str], k: int, seed: int = 5) -> Pipeline:
    """Standardized numeric features -> k-means with k clusters."""
    vec = VectorAssembler(inputCols=features, outputCol="__raw")
    scale = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True)
    km = KMeans(featuresCol="__features", predictionCol="segment", k=k, seed=seed, maxIter=40)
    return Pipeline(stages=[vec, scale, km])


def return_forecaster(lags: list[str]) -> Pipeline:
    """Linear autoregression of the next return on recent returns."""
    vec = VectorAssembler(inputCols=lags, outputCol="__features")
    lr = LinearRegression(featuresCol="__features", labelCol="__label", predictionCol="__pred",
                          regParam=1e-4, elasticNetParam=0.0)
    return Pipeline(stages=[vec, lr])


