"""Learned views: planted anomalies are found, clusters cover every scenario."""

from __future__ import annotations
from pnlscope.plans import catalog


def test_scores_follow_the_robust_rule(spark, small):
    rows = catalog.pnl_anomaly_model(spark, small).collect()
    for r in rows:
        if r.reason == "deviation":
            assert r.score > 10
            if r.spread > 0:
                expected = abs(r.pnl - r.typical_pnl) / r.spread
                assert abs(r.score - expected) <= 1e-9 * max(1.0, expected)
        else:
            assert r.reason == "non_finite" and r.score is None


def test_clusters_cover_every_scenario_once(spark, small):
    out = catalog.scenario_clustering(spark, small).collect()
    scenarios = {r.scenarioId for r in catalog.base_amounts(spark, small)
                 .select("scenarioId").distinct().collect()}
    assert sorted(r.scenario_id for r in out) == sorted(scenarios)
    sizes = {}
    for r in out:
        sizes[r.cluster] = sizes.get(r.cluster, 0) + 1
        assert r.distance >= 0
    assert all(r.cluster_size == sizes[r.cluster] for r in out)
    assert 1 <= len(sizes) <= 4
