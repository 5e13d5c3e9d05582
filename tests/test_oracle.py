"""Queries against expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from pnlscope.operators import dedup, drilldown, messages, quality, risk, scenarios
from pnlscope.plans import catalog
from pnlscope.sources import tables
from tests.compare import assert_same, duck

BK = ["busDate", "dealId", "prodId", "portFolioId", "scenarioId"]
IDENT = BK + ["baseOrWhatIf"]

CASES = [
    ("dedup_facts", dedup.DEDUP_FACTS_SQL, IDENT),
    ("base_totals", scenarios.BASE_TOTALS_SQL, ["portfolio_id", "scenario_id"]),
    ("whatif_totals", scenarios.WHATIF_TOTALS_SQL, ["portfolio_id", "scenario_id"]),
    ("whatif_join", scenarios.WHATIF_JOIN_SQL, BK),
    ("stage_counts", scenarios.STAGE_COUNTS_SQL, None),
    ("orphan_whatif_rows", scenarios.ORPHAN_WHATIF_ROWS_SQL, BK),
    ("totals_by_business_date", scenarios.TOTALS_BY_BUSINESS_DATE_SQL,
     ["portfolio_id", "scenario_id", "bus_date"]),
    ("product_rollup", scenarios.PRODUCT_ROLLUP_SQL,
     ["level", "portfolio_id", "prod_id", "scenario_id"]),
    ("whatif_delta", scenarios.WHATIF_DELTA_SQL, ["portfolio_id", "scenario_id"]),
    ("parse_facts", messages.PARSE_FACTS_SQL, ["partition", "offset"]),
    ("parse_rejects", messages.PARSE_REJECTS_SQL, ["partition", "offset"]),
    ("key_value_mismatch", messages.KEY_VALUE_MISMATCH_SQL, ["partition", "offset"]),
    ("redelivered_messages", messages.REDELIVERED_MESSAGES_SQL, ["key", "value"]),
    ("late_messages", messages.LATE_MESSAGES_SQL, ["partition", "offset"]),
    ("partition_offsets_summary", messages.PARTITION_OFFSETS_SUMMARY_SQL, ["topic", "partition"]),
    ("tag_and_key", messages.TAG_AND_KEY_SQL, ["path", "line_no"]),
    ("scan_lines", messages.SCAN_LINES_SQL, ["path", "line_no"]),
    ("unknown_tags", quality.UNKNOWN_TAGS_SQL, ["tag"]),
    ("identity_collisions", quality.IDENTITY_COLLISIONS_SQL, ["uid"]),
    ("invalid_business_dates", quality.INVALID_BUSINESS_DATES_SQL, ["bus_date"]),
    ("published_count", quality.PUBLISHED_COUNT_SQL, ["tag"]),
    ("input_file_audit", quality.INPUT_FILE_AUDIT_SQL, ["path"]),
    ("stale_deals", quality.STALE_DEALS_SQL, ["deal_id", "prod_id", "portfolio_id"]),
    ("base_slice", scenarios.BASE_SLICE_SQL, BK),
    ("whatif_slice", scenarios.WHATIF_SLICE_SQL, BK),
    ("whatif_fuse", scenarios.WHATIF_FUSE_SQL, BK),
    ("override_coverage", scenarios.OVERRIDE_COVERAGE_SQL, ["portfolio_id"]),
    ("scenario_coverage", quality.SCENARIO_COVERAGE_SQL,
     ["bus_date", "deal_id", "prod_id", "portfolio_id"]),
    ("deal_attribute_conflicts", quality.DEAL_ATTRIBUTE_CONFLICTS_SQL, ["deal_id"]),
    ("scenario_ranking", risk.SCENARIO_RANKING_SQL, ["scenario_id"]),
    ("top_deal_contributors", risk.TOP_DEAL_CONTRIBUTORS_SQL, ["portfolio_id", "rank"]),
    ("whatif_top_movers", risk.WHATIF_TOP_MOVERS_SQL, ["portfolio_id", "rank"]),
    ("decode_messages", messages.DECODE_MESSAGES_SQL, ["partition", "offset"]),
    ("pending_requests", messages.PENDING_REQUESTS_SQL, ["drilldown_request_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_expected_sql(spark, request, scale, name, sql, key):
    folder = request.getfixturevalue(scale)
    assert_same(getattr(catalog, name)(spark, folder), duck(folder, sql), key)


RISK_CASES = [
    ("worst_scenarios", risk.WORST_SCENARIOS_SQL, ["portfolio_id", "rank"]),
    ("portfolio_var", risk.PORTFOLIO_VAR_SQL, ["portfolio_id"]),
    ("portfolio_expected_shortfall", risk.PORTFOLIO_EXPECTED_SHORTFALL_SQL, ["portfolio_id"]),
    ("portfolio_correlation", risk.PORTFOLIO_CORRELATION_SQL, ["portfolio_a", "portfolio_b"]),
]


@pytest.mark.parametrize("name,sql,key", RISK_CASES, ids=[c[0] for c in RISK_CASES])
def test_risk_views_match_expected_sql(spark, medium, name, sql, key):
    totals = duck(medium, scenarios.BASE_TOTALS_SQL)
    assert_same(getattr(catalog, name)(spark, medium),
                duck(medium, sql, {"base_totals": totals}), key, rel=1e-7)


def test_daily_change_matches_expected_sql(spark, medium):
    by_date = duck(medium, scenarios.TOTALS_BY_BUSINESS_DATE_SQL)
    expected = duck(medium, risk.DAILY_PNL_CHANGE_SQL, {"totals_by_business_date": by_date})
    assert_same(catalog.daily_pnl_change(spark, medium), expected,
                ["portfolio_id", "scenario_id", "bus_date"], rel=1e-7)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_whatif_job_totals_and_counts(spark, request, scale):
    from pnlscope.plans import jobs
    from pnlscope.session import new_work_dir
    from pnlscope.sources import tables
    folder = request.getfixturevalue(scale)
    report = jobs.whatif_job(spark, tables.facts_table(spark, folder),
                             f"{new_work_dir(spark, 'test-whatif')}/aggr")
    assert_same(report.totals, duck(folder, scenarios.WHATIF_TOTALS_SQL),
                ["portfolio_id", "scenario_id"])
    expected = duck(folder, scenarios.STAGE_COUNTS_SQL).iloc[0].to_dict()
    assert {k: int(v) for k, v in expected.items()} == report.stage_counts


def test_var_by_business_date_matches_expected_sql(spark, medium):
    by_date = duck(medium, scenarios.TOTALS_BY_BUSINESS_DATE_SQL)
    expected = duck(medium, risk.VAR_BY_BUSINESS_DATE_SQL, {"totals_by_business_date": by_date})
    assert_same(catalog.var_by_business_date(spark, medium), expected,
                ["portfolio_id", "bus_date"], rel=1e-7)


def test_reject_summary_adds_up_to_rejects(spark, medium):
    from pyspark.sql import functions as F
    summary = catalog.reject_summary(spark, medium)
    rejects = catalog.parse_rejects(spark, medium)
    by_reason = {r.reason: r.n for r in summary.groupBy("reason").agg(F.sum("records").alias("n")).collect()}
    assert by_reason == {r.reason: r["count"] for r in rejects.groupBy("reason").count().collect()}
