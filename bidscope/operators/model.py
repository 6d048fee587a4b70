"""Click-probability model: the chance that an effective impression is clicked, from
ad slot, app, channel, device and region.

An effective impression counts as clicked when an effective click event shares its
session id. Features are hashed (no vocabulary is collected to the driver, so the model
size does not grow with the number of apps or cities) and a distributed logistic
regression is fitted with Spark ML.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.measures import measure_tests

CATEGORICAL = ["adspacetype", "appid", "adplatformproviderid", "client", "devicetype",
               "networkmannername", "ispname", "provincename", "cityname"]
HASH_FEATURES = 1 << 18


def click_training_rows(events: DataFrame) -> DataFrame:
    """Effective impressions with a ``clicked`` label (1.0 when an effective click
    shares the session id). Click sessions are deduplicated before the join, so a
    session clicked many times still labels each impression once."""
    tests = measure_tests()
    clicks = (events.where(tests["clicks"]).select("sessionid").distinct()
              .withColumn("clicked", F.lit(1.0)))
    impressions = events.where(tests["impressions"]).select(
        "sessionid", *[F.col(c).cast("string").alias(c) for c in CATEGORICAL])
    return (impressions.join(clicks, "sessionid", "left")
            .withColumn("clicked", F.coalesce(F.col("clicked"), F.lit(0.0))))


def click_model_pipeline(reg: float = 0.01, max_iter: int = 25) -> Pipeline:
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="features",
                           numFeatures=HASH_FEATURES, categoricalCols=CATEGORICAL)
    # Without standardization the penalty is the same for every value, so values seen in
    # few impressions stay close to the base rate.
    lr = LogisticRegression(featuresCol="features", labelCol="clicked", regParam=reg,
                            maxIter=max_iter, elasticNetParam=0.0, standardization=False)
    return Pipeline(stages=[hasher, lr])


def fit_click_model(rows: DataFrame, reg: float = 0.01, max_iter: int = 25) -> PipelineModel:
    """Fits the hashed-feature logistic regression on labelled rows."""
    return click_model_pipeline(reg, max_iter).fit(rows)


def score_clicks(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``click_probability`` to impression rows."""
    scored = model.transform(rows)
    return scored.select(*rows.columns,
                         vector_to_array("probability")[1].alias("click_probability"))


def cross_scored_clicks(rows: DataFrame, folds: int = 2, fit_rows: int = 5_000_000) -> DataFrame:
    """Adds to each labelled impression the ``click_probability`` of a model that has not
    seen its session, so the scores can be compared with the labels.

    Sessions are dealt to ``folds`` parts by hash, and each part is scored by a model of
    the others. A model learns from about ``fit_rows`` impressions at most, chosen by
    session hash; every impression is scored. The probability is null where there are no
    other sessions to learn from."""
    session = F.when(F.col("sessionid").isNull(), F.xxhash64(*CATEGORICAL)).otherwise(F.xxhash64("sessionid"))
    fold = F.pmod(session, F.lit(folds))
    sizes = {r.fold: r["count"] for r in rows.groupBy(fold.alias("fold")).count().collect()}
    scored, chosen = rows, F.lit(None).cast("double")
    for k in range(folds):
        others = sum(n for f, n in sizes.items() if f != k)
        if not others:
            continue
        share = F.pmod(F.xxhash64(session, F.lit("fit")), F.lit(1_000_000)) < 1_000_000 * fit_rows / others
        sample = rows.where((fold != k) & share).persist(StorageLevel.MEMORY_AND_DISK)
        scored = score_clicks(fit_click_model(sample), scored).withColumnRenamed("click_probability", f"_fold_{k}")
        sample.unpersist()
        chosen = F.when(fold == k, F.col(f"_fold_{k}")).otherwise(chosen)
    return scored.select(*rows.columns, chosen.alias("click_probability"))
