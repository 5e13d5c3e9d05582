"""Properties that must hold whatever the data."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pnlscope.operators import dedup, drilldown, messages, scenarios
from pnlscope.plans import catalog
from pnlscope.sources import tables
from tests.compare import assert_same
from tests.fixtures import messages_df


def test_without_overrides_whatif_equals_base(spark, small):
    store = tables.facts_table(spark, small).filter(F.col("baseOrWhatIf") != "WHATIF")
    base = scenarios.base_totals(scenarios.base_slice(dedup.dedup_facts(store)))
    whatif = scenarios.whatif_totals(scenarios.whatif_fuse(scenarios.overlay_join(store)))
    assert_same(whatif, base.toPandas(), ["portfolio_id", "scenario_id"])


def test_true_filter_by_portfolio_equals_base_totals(spark, small):
    base = catalog.base_slice(spark, small)
    rows = drilldown.drilldown(base, 1, "true", "portFolioId").select(
        F.col("dim_1").alias("portfolio_id"), "scenario_id", F.col("dim_1_pnl").alias("sum_pnl"))
    assert_same(rows, catalog.base_totals(spark, small).toPandas(), ["portfolio_id", "scenario_id"])


def test_joined_rows_equal_base_rows(spark, small):
    counts = catalog.stage_counts(spark, small).first()
    assert counts.joined_rows == counts.base_rows == catalog.base_slice(spark, small).count()


# Made-up field values: text without commas, integers within 32 bits and
# amounts that are exact 32-bit floats.
_TEXT = st.text(alphabet=st.characters(blacklist_characters=",", blacklist_categories=("Cs",)),
                max_size=12)
_RECORD = st.tuples(_TEXT, _TEXT, _TEXT, _TEXT, st.integers(-2**31, 2**31 - 1),
                    st.floats(width=32, allow_nan=True, allow_infinity=True),
                    st.sampled_from(["BASE", "WHATIF", "base", "WhatIf "]))


@settings(max_examples=25, deadline=None)
@given(st.lists(_RECORD, min_size=1, max_size=20))
def test_well_formed_records_round_trip(spark, records):
    values = []
    for date, deal, prod, folio, scenario, pnl, tag in records:
        text = "NaN" if math.isnan(pnl) else ("Infinity" if pnl == math.inf else
                                               "-Infinity" if pnl == -math.inf else repr(pnl))
        values.append(f"{date},{deal},{prod},{folio},{scenario},{text},{tag}")
    rows = messages.parse_records(messages_df(spark, values, keys=["k"] * len(values))) \
        .orderBy("offset").collect()
    assert [r.reason for r in rows] == [None] * len(records)
    for row, (date, deal, prod, folio, scenario, pnl, tag) in zip(rows, records):
        assert (row.busDate, row.dealId, row.prodId, row.portFolioId, row.scenarioId,
                row.baseOrWhatIf) == (date, deal, prod, folio, scenario, tag)
        assert (math.isnan(pnl) and math.isnan(row.pnl)) or row.pnl == pnl
        assert row.uid == f"{date}{deal}{prod}{folio}{scenario}{tag}"


def test_pnl_explain_matches_brute_force(spark, small):
    import collections
    got = catalog.pnl_explain(spark, small).toPandas()
    amounts = collections.defaultdict(lambda: collections.defaultdict(float))
    for r in catalog.base_amounts(spark, small).toPandas().itertuples():
        amounts[(r.portFolioId, r.scenarioId, r.busDate)][r.dealId] += float(r.pnl)
    dates = collections.defaultdict(list)
    for portfolio, scenario, day in amounts:
        dates[(portfolio, scenario)].append(day)
    expected = {}
    for (portfolio, scenario), days in dates.items():
        days.sort()
        for prev, cur in zip(days, days[1:]):
            now, before = amounts[(portfolio, scenario, cur)], amounts[(portfolio, scenario, prev)]
            expected[(portfolio, scenario, cur)] = (
                prev,
                sum(v for k, v in now.items() if k not in before),
                -sum(v for k, v in before.items() if k not in now),
                sum(now[k] - before[k] for k in now if k in before))
    assert len(got) == len(expected)

    def same(x, y):
        return (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)

    for r in got.itertuples():
        prev, new, dropped, reval = expected[(r.portfolio_id, r.scenario_id, r.bus_date)]
        assert r.prev_bus_date == prev
        assert same(r.new_deals, new) and same(r.dropped_deals, dropped)
        assert same(r.revaluation, reval)
