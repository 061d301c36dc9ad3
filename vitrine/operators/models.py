"""Models: buyer clusters and purchase propensity.

Feature tables are built with grouped aggregations (one row per buyer or
per session) and the learning runs on Spark MLlib, so training
and scoring stay distributed.  Nothing here reads the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import AS_OF, DEFAULT_DAY
from vitrine.functions import local_date_of_micros, yyyymmdd_to_date
from vitrine.operators import web


def _d(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# M2 ------------------------------------------------------------------------

RFM_FEATURES = ("recency_days", "frequency", "monetary")


def buyer_features(web_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Recency from ``as_of``, purchase rows and revenue per buyer."""
    p = web_events.filter((F.col("event_name") == "purchase") & F.col("user_pseudo_id").isNotNull())
    per = p.groupBy("user_pseudo_id").agg(
        F.max(yyyymmdd_to_date(F.col("event_date"))).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("ecommerce.purchase_revenue").alias("monetary"))
    return per.select("user_pseudo_id",
                      F.datediff(F.lit(_d(as_of)), "_last").cast("long").alias("recency_days"),
                      "frequency", "monetary")


def fit_user_clusters(features: DataFrame, k: int = 4, seed: int = 42) -> PipelineModel:
    """Mean imputation, standardisation (mean 0, unit variance) and k-means."""
    cols = [F.col(c).cast("double").alias(f"{c}_f") for c in RFM_FEATURES]
    data = features.select("user_pseudo_id", *cols)
    names = [f"{c}_f" for c in RFM_FEATURES]
    data = data.persist()
    pipe = Pipeline(stages=[
        Imputer(inputCols=names, outputCols=[f"{n}_i" for n in names], strategy="mean"),
        VectorAssembler(inputCols=[f"{n}_i" for n in names], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_std", withMean=True, withStd=True),
        KMeans(featuresCol="_std", predictionCol="_cluster", k=k, seed=seed, maxIter=100,
               tol=1e-9),
    ])
    model = pipe.fit(data)
    data.unpersist()
    return model


def assign_user_clusters(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Nearest-centroid assignment, clusters numbered 1…k by ascending
    centroid monetary value (the third standardised coordinate)."""
    cols = [F.col(c).cast("double").alias(f"{c}_f") for c in RFM_FEATURES]
    scored = model.transform(features.select("user_pseudo_id", *RFM_FEATURES, *cols))
    centers = model.stages[-1].clusterCenters()
    order = sorted(range(len(centers)), key=lambda i: (float(centers[i][2]), i))
    renumber = {old: new + 1 for new, old in enumerate(order)}
    cid = None
    for old, new in renumber.items():
        cond = F.col("_cluster") == old
        cid = F.when(cond, F.lit(new)) if cid is None else cid.when(cond, F.lit(new))
    return scored.select("user_pseudo_id", "recency_days", "frequency", "monetary",
                         cid.cast("long").alias("cluster_id"))


# M3 ------------------------------------------------------------------------

SESSION_FEATURES = ("pageviews", "add_to_cart_events", "engagement_seconds", "is_new_user")


def session_features(web_events: DataFrame) -> DataFrame:
    """One row per (user, session id) — a NULL id is one session per user —
    with the propensity features and the purchase label."""
    ev = web.flatten(web_events)
    name = F.col("event_name")
    s = ev.groupBy("user_pseudo_id", "session_id").agg(
        F.min("device_category").alias("device_category"),
        F.min("shard_event_date").alias("event_date"),
        F.min("first_touch_ts").alias("_ft"),
        F.count_if(name == "page_view").cast("long").alias("pageviews"),
        F.count_if(name == "add_to_cart").cast("long").alias("add_to_cart_events"),
        (F.sum("engagement_msec") / 1000.0).alias("engagement_seconds"),
        F.max((name == "purchase").cast("int")).alias("label"))
    is_new = F.when(F.col("event_date") == local_date_of_micros(F.col("_ft")), 1).otherwise(0)
    return s.withColumn("is_new_user", is_new.cast("long")).drop("_ft")


def fit_propensity(sessions: DataFrame, seed: int = 42) -> PipelineModel:
    """Class-balanced logistic regression; fails clearly on one class.

    Each class is weighted n / (2 × its count).  The cart-count coefficient
    is bounded below by 0, so more cart events never lower the score.
    """
    sessions = sessions.persist()
    counts = {r["label"]: r["n"] for r in
              sessions.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len([c for c in counts if c is not None]) < 2:
        raise ValueError(f"purchase propensity needs both classes; training labels: {counts}")
    total = sum(counts.values())
    w = {lab: total / (2.0 * n) for lab, n in counts.items()}
    data = sessions.withColumn(
        "_w", F.when(F.col("label") == 1, F.lit(w[1])).otherwise(F.lit(w[0])))
    numeric = ["pageviews", "add_to_cart_events", "engagement_seconds", "is_new_user"]
    data = data.select("label", "_w", F.coalesce("device_category", F.lit("unknown")).alias("_dev"),
                       *[F.col(c).cast("double").alias(f"{c}_f") for c in numeric])
    features = Pipeline(stages=[
        Imputer(inputCols=[f"{c}_f" for c in numeric], outputCols=[f"{c}_i" for c in numeric],
                strategy="mean"),
        StringIndexer(inputCol="_dev", outputCol="_dev_i", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_dev_i"], outputCols=["_dev_v"], dropLast=False,
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_i" for c in numeric] + ["_dev_v"], outputCol="_x",
                        handleInvalid="keep"),
    ]).fit(data)
    assembled = features.transform(data).persist()
    n_features = assembled.select("_x").first()["_x"].size
    # The assembled vector starts with the numeric features in ``numeric`` order.
    lower = [-1e12] * n_features
    lower[numeric.index("add_to_cart_events")] = 0.0
    lr = LogisticRegression(featuresCol="_x", labelCol="label", weightCol="_w", maxIter=200,
                            lowerBoundsOnCoefficients=Matrices.dense(1, n_features, lower))
    model = PipelineModel(stages=[*features.stages, lr.fit(assembled)])
    assembled.unpersist()
    sessions.unpersist()
    return model


def score_propensity(sessions: DataFrame, model: PipelineModel) -> DataFrame:
    numeric = ["pageviews", "add_to_cart_events", "engagement_seconds", "is_new_user"]
    data = sessions.select("*", F.coalesce("device_category", F.lit("unknown")).alias("_dev"),
                           *[F.col(c).cast("double").alias(f"{c}_f") for c in numeric])
    scored = model.transform(data)
    return scored.select(
        "user_pseudo_id", "session_id", "event_date", "device_category", "is_new_user",
        "pageviews", "add_to_cart_events", "engagement_seconds",
        vector_to_array("probability")[1].alias("purchase_probability"))


def purchase_propensity(web_events: DataFrame, day=DEFAULT_DAY) -> tuple[DataFrame, PipelineModel]:
    """Train on all sessions; score the day's finalised sessions without a purchase."""
    model = fit_propensity(session_features(web_events))
    day = _d(day)
    todays = web_events.filter((F.col("shard_date") == F.lit(day)) & ~F.col("is_intraday"))
    candidates = session_features(todays).filter(F.col("label") == 0)
    return score_propensity(candidates, model), model
