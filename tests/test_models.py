"""Model laws: anomaly bounds and probabilities, nearest-centroid
clusters, and the class-balanced propensity model."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.builders import event, frame, micros
from vitrine.operators import models, revenue
from vitrine.sources.tables import read_table


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    """The regular tables and the copy with NULLs, repeated rows and keys."""
    return request.getfixturevalue(request.param)


def test_anomaly_laws_on_the_export(spark, tables):
    scored, model = revenue.revenue_anomalies(read_table(spark, tables, "web_events"))
    rows = scored.collect()
    assert rows
    for r in rows:
        assert r.lower_bound <= r.upper_bound
        assert 0.0 <= r.anomaly_probability <= 1.0
        outside = r.actual_revenue < r.lower_bound or r.actual_revenue > r.upper_bound
        assert r.is_anomaly == outside == (r.anomaly_probability > 0.95)
    assert model.count() <= 7


def test_planted_spike_is_flagged(spark):
    # Made-up purchases: 40 days at revenue 100 ± 10, one day at ten times that.
    rows = []
    for i in range(40):
        day = 1 + i % 28
        month = 9 if i < 28 else 10
        amount = 1000.0 if i == 20 else 100.0 + (i % 5) * 5
        rows.append(event("purchase", f"u{i}", micros(2026, month, day), sid=i, revenue=amount))
    scored, _ = revenue.revenue_anomalies(frame(spark, rows))
    flagged = {r.actual_revenue for r in scored.filter("is_anomaly").collect()}
    assert 1000.0 in flagged
    assert len(flagged) == 1


def test_clusters_are_nearest_centroids(spark, tables):
    feats = models.buyer_features(read_table(spark, tables, "web_events"))
    model = models.fit_user_clusters(feats)
    out = models.assign_user_clusters(feats, model)
    assert out.count() == feats.count()
    ids = {r.cluster_id for r in out.select("cluster_id").distinct().collect()}
    assert ids <= {1, 2, 3, 4}
    scored = model.transform(feats.select("user_pseudo_id", *[
        F.col(c).cast("double").alias(f"{c}_f") for c in models.RFM_FEATURES]))
    centers = model.stages[-1].clusterCenters()
    for r in scored.select("_std", "_cluster").collect():
        dists = [sum((a - b) ** 2 for a, b in zip(r["_std"], c)) for c in centers]
        assert math.isclose(dists[r["_cluster"]], min(dists), rel_tol=1e-9, abs_tol=1e-12)
    same = out.groupBy("recency_days", "frequency", "monetary").agg(
        F.count_distinct("cluster_id").alias("n")).filter("n > 1")
    assert same.count() == 0
    monetary = {r.cluster_id: r.m for r in out.groupBy("cluster_id").agg(
        F.avg("monetary").alias("m")).collect()}
    order = [monetary[k] for k in sorted(monetary)]
    assert order == sorted(order)


def test_propensity_scores_and_cart_monotonicity(spark, tables):
    events = read_table(spark, tables, "web_events")
    scored, model = models.purchase_propensity(events)
    rows = scored.collect()
    assert rows and all(0.0 <= r.purchase_probability <= 1.0 for r in rows)
    probe = scored.limit(20)
    more_carts = probe.withColumn("add_to_cart_events", F.col("add_to_cart_events") + 3)
    base = {(r.user_pseudo_id, r.session_id): r.purchase_probability
            for r in models.score_propensity(probe.drop("purchase_probability"), model).collect()}
    bumped = {(r.user_pseudo_id, r.session_id): r.purchase_probability
              for r in models.score_propensity(more_carts.drop("purchase_probability"), model).collect()}
    for k, p in base.items():
        assert bumped[k] >= p - 1e-12


def test_propensity_fails_clearly_with_one_class(spark):
    # Made-up sessions that never purchase.
    rows = [event("page_view", f"u{i}", micros(2026, 10, 30, 10), sid=i) for i in range(5)]
    sessions = models.session_features(frame(spark, rows))
    with pytest.raises(ValueError, match="both classes"):
        models.fit_propensity(sessions)
