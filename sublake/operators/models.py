"""Models over current subscriptions: churn scoring and behavioural segments.

Both are Spark ML pipelines (indexing, one-hot encoding, vector assembly
and a distributed learner), trained and applied on executors. Features
come only from each subscription's current record.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sublake.functions.text import subscription_key
from sublake.functions.times import birth_date_value
from sublake.operators.current import age_band, age_years, current_records

CATEGORICAL = ("plan", "status", "payment_method", "payment_term", "subscription_term", "state_UF", "gender")
NUMERIC = ("age",)


def feature_frame(raw: DataFrame) -> DataFrame:
    """One row per current subscription with the model features."""
    cur = current_records(raw, extra=("subscription_term", "gender", "birth_date"))
    birth = birth_date_value("birth_date")
    age = age_years(birth, F.to_date("updated_at"))
    age = F.when((age >= 0) & (age <= 120), age.cast("double"))
    cols = [
        F.when(F.col(c).isNull(), F.lit("<null>")).when(F.col(c) == "", F.lit("<empty>")).otherwise(F.col(c)).alias(c)
        for c in CATEGORICAL
    ]
    return cur.select(
        "uid",
        *cols,
        F.coalesce(age, F.lit(-1.0)).alias("age"),
        F.when(age.isNull(), 1.0).otherwise(0.0).alias("age_missing"),
        age_band(birth, F.to_date("updated_at")).alias("age_band"),
    )


def _encoder_stages(categorical: tuple[str, ...]):
    """One indexer for all columns (a single pass) and a one-hot encoder."""
    idx = StringIndexer(
        inputCols=list(categorical), outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    ohe = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical],
        outputCols=[f"{c}_vec" for c in categorical],
        handleInvalid="keep",
    )
    return [idx, ohe]


def churn_encoder() -> Pipeline:
    """Indexing, one-hot encoding and assembly of the churn features."""
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["age", "age_missing"], outputCol="features"
    )
    return Pipeline(stages=_encoder_stages(CATEGORICAL) + [assembler])


def churn_learner() -> LogisticRegression:
    """A lightly regularised logistic regression."""
    return LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=20)


# Score bins of the AUC histogram: at most this many rows reach the driver.
AUC_BINS = 10_000


def roc_auc(scored: DataFrame, bins: int = AUC_BINS) -> float | None:
    """Area under the ROC curve of (label, score) rows.

    Scores are binned into a histogram of positives and negatives with a
    distributed aggregation; the area follows from the rank-sum formula
    over the bins, counting pairs in one bin as half-ordered.
    """
    hist = (
        scored.groupBy(F.round(F.col("score") * bins).cast("long").alias("b"))
        .agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
        .orderBy("b")
        .collect()
    )
    total_pos = sum(r["pos"] for r in hist)
    total_neg = sum(r["neg"] for r in hist)
    if total_pos == 0 or total_neg == 0:
        return None
    below, area = 0.0, 0.0
    for r in hist:
        area += r["pos"] * (below + r["neg"] / 2.0)
        below += r["neg"]
    return float(area / (total_pos * total_neg))


@dataclass
class ChurnResult:
    scores: DataFrame
    cross_fitted_auc: float | None
    labelled: int
    model_path: str | None


def churn_model(
    raw: DataFrame,
    labels: DataFrame,
    folds: int = 3,
    seed: int = 7,
    model_path: str | None = None,
) -> ChurnResult:
    """Train on the churn labels, report a cross-fitted AUC and score everyone.

    The feature encoding uses no labels, so it is fitted once on every
    current subscription. Each labelled subscription is then scored by a
    regression trained on the other folds (folds from a seeded hash of
    the uid), and the area under the ROC curve of those scores is
    reported. The final regression uses every usable label; the encoder
    and regression are saved together with the feature list.
    """
    # Cached: every indexer fit and the scoring pass reuse the current records.
    feats = feature_frame(raw).cache()
    encoder = churn_encoder().fit(feats)
    encoded = encoder.transform(feats).select("uid", "features").cache()
    lab = labels.select(subscription_key(F.lower("uid")).alias("uid"), F.col("churned").cast("double").alias("label"))
    train = encoded.join(lab, "uid").withColumn(
        "_fold", F.pmod(F.xxhash64(F.col("uid"), F.lit(seed)), F.lit(folds))
    ).cache()
    labelled = train.count()
    auc = None
    if labelled > 0 and folds >= 2:
        scored = None
        for k in range(folds):
            m = churn_learner().fit(train.where(F.col("_fold") != k))
            part = m.transform(train.where(F.col("_fold") == k)).select("label", "probability")
            scored = part if scored is None else scored.unionByName(part)
        auc = roc_auc(scored.select("label", vector_to_array("probability")[1].alias("score")))
    final = churn_learner().fit(train)
    train.unpersist()
    model = PipelineModel(stages=[*encoder.stages, final])
    if model_path:
        model.write().overwrite().save(f"{model_path}/pipeline")
        meta = {"categorical": list(CATEGORICAL), "numeric": ["age", "age_missing"], "folds": folds,
                "seed": seed, "cross_fitted_auc": auc, "labelled": labelled}
        feats.sparkSession.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{model_path}/features")
    scores = final.transform(encoded).select("uid", vector_to_array("probability")[1].alias("churn_probability"))
    feats.unpersist()
    return ChurnResult(scores=scores, cross_fitted_auc=auc, labelled=labelled, model_path=model_path)


SEGMENT_FEATURES = ("plan", "status", "payment_method", "payment_term", "gender")


def subscriber_segments(raw: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """K-means segments of current subscriptions over plan, payment and age."""
    feats = feature_frame(raw).cache()
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in SEGMENT_FEATURES] + ["age", "age_missing"], outputCol="_raw"
    )
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=20)
    model = Pipeline(stages=_encoder_stages(SEGMENT_FEATURES) + [assembler, scaler, km]).fit(feats)
    feats.unpersist()
    out = model.transform(feats)
    return out.select(
        "uid",
        F.col("segment").cast("int").alias("segment"),
        F.when(F.col("plan") == "<null>", None).otherwise(F.col("plan")).alias("plan"),
        F.when(F.col("payment_method") == "<null>", None).otherwise(F.col("payment_method")).alias("payment_method"),
        "age_band",
    )
