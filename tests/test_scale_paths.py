"""The skew-proof code paths give the same answers as the direct ones.

Blocked prefix scans and bucketed top-k only differ from a plain window when
partitions span several blocks or groups several buckets, so these tests
force tiny blocks and many buckets.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pnlscope.operators import messages, risk
from pnlscope.plans import catalog
from pnlscope.sources import tables
from tests.compare import assert_same, duck


@pytest.mark.parametrize("block", [1, 7, 64])
def test_late_messages_with_small_blocks(spark, medium, block):
    got = messages.late_messages(tables.messages_table(spark, medium), block=block)
    assert_same(got, duck(medium, messages.LATE_MESSAGES_SQL), ["partition", "offset"])


@pytest.mark.parametrize("block", [1, 5, 100])
def test_partition_summary_with_small_blocks(spark, medium, block):
    got = messages.partition_offsets_summary(tables.messages_table(spark, medium), block=block)
    assert_same(got, duck(medium, messages.PARTITION_OFFSETS_SUMMARY_SQL), ["topic", "partition"])


def test_bucketed_top_k_equals_plain_ranking(spark, medium):
    base = catalog.base_amounts(spark, medium)
    per_deal = base.groupBy(F.col("portFolioId").alias("g"), F.col("dealId").alias("d")).agg(
        F.sum(F.col("pnl").cast("double")).alias("v"))
    order = [F.col("v").asc(), F.col("d").asc()]
    per_deal = per_deal.checkpoint()
    got = risk.top_k(per_deal, ["g"], order, 10, spread_by="d", buckets=16)
    plain = per_deal.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    expected = plain.filter("rank <= 10")
    assert_same(got, expected.toPandas(), ["g", "rank"])


def test_deal_sessions_match_gap_rule(spark, small):
    got = {(r.key, r.session_start): (r.session_end, r.records)
           for r in catalog.deal_publish_sessions(spark, small).collect()}
    rows = (tables.messages_table(spark, small).filter("key IS NOT NULL")
            .select(F.col("key").cast("string").alias("k"), "timestamp").toPandas())
    expected = {}
    for key, group in rows.sort_values("timestamp").groupby("k"):
        start = prev = None
        count = 0
        for ts in group["timestamp"]:
            if prev is not None and (ts - prev).total_seconds() > 300:
                expected[(key, start)] = (prev, count)
                start, count = None, 0
            start = ts if start is None else start
            prev, count = ts, count + 1
        expected[(key, start)] = (prev, count)
    norm = {(k, s.replace(tzinfo=None)): (e.replace(tzinfo=None), n)
            for (k, s), (e, n) in expected.items()}
    assert got == norm


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_heavy_portfolios_bounds(spark, request, scale):
    folder = request.getfixturevalue(scale)
    counts = {r.portFolioId: r["count"]
              for r in tables.facts_table(spark, folder).groupBy("portFolioId").count().collect()}
    total = sum(counts.values())
    got = {r.portfolio_id: r.approx_rows for r in catalog.heavy_portfolios(spark, folder).collect()}
    for portfolio, n in counts.items():
        if n >= 0.05 * total:
            assert portfolio in got
        if n < 0.04 * total:
            assert portfolio not in got
    for portfolio, approx in got.items():
        assert abs(approx - counts[portfolio]) <= 0.1 * counts[portfolio]


def test_approximations_stay_within_bounds(spark, medium):
    base = catalog.base_amounts(spark, medium).toPandas()
    exact = base.groupby("portFolioId")["dealId"].nunique().to_dict()
    for r in catalog.approx_distinct_deals(spark, medium).collect():
        assert abs(r.approx_deals - exact[r.portfolio_id]) <= 0.05 * exact[r.portfolio_id]
    finite = base[~base["pnl"].isna() & (base["pnl"] == base["pnl"])]
    import math
    for r in catalog.approx_pnl_quantiles(spark, medium).collect():
        values = sorted(finite[finite["portFolioId"] == r.portfolio_id]["pnl"].astype(float))
        n = len(values)
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.pnl_quantile]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
