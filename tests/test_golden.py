"""Known answers on a hand-made feed."""

from __future__ import annotations

from pyspark.sql import functions as F

from pnlscope.operators import dedup, drilldown, messages, scenarios
from tests.fixtures import GOLDEN_REQUESTS, GOLDEN_VALUES, messages_df, requests_df


def _store(spark):
    facts = dedup.first_arrivals(messages.parse_facts(messages_df(spark, GOLDEN_VALUES)))
    return facts.drop("copies")


def _as_dict(df, value="sum_pnl"):
    return {(r.portfolio_id, r.scenario_id): r[value] for r in df.collect()}


def test_base_and_whatif_totals(spark):
    store = _store(spark)
    base = scenarios.base_totals(scenarios.base_slice(store))
    assert _as_dict(base) == {("PORTF_001", 1): 100.5, ("PORTF_001", 2): -40.25,
                              ("PORTF_003", 1): 35.0, ("PORTF_003", 2): -8.0}
    whatif = scenarios.whatif_totals(scenarios.whatif_fuse(scenarios.overlay_join(store)))
    assert _as_dict(whatif) == {("PORTF_001", 1): 100.5, ("PORTF_001", 2): 0.0,
                                ("PORTF_003", 1): 37.5, ("PORTF_003", 2): -8.0}


def test_overlay_equals_join_of_slices(spark):
    store = _store(spark)
    facts = dedup.dedup_facts(store)
    joined = scenarios.whatif_join(scenarios.base_slice(facts), scenarios.whatif_slice(facts))
    assert sorted(joined.collect()) == sorted(scenarios.overlay_join(store).collect())


def test_stage_counts(spark):
    row = scenarios.stage_counts(_store(spark)).first()
    assert (row.store_rows, row.facts, row.base_rows, row.whatif_rows, row.joined_rows,
            row.overridden_rows) == (10, 10, 6, 3, 6, 2)


def test_first_arrival_keeps_first_amount(spark):
    kept = _store(spark).filter((F.col("dealId") == "D2") & (F.col("baseOrWhatIf") == "BASE"))
    assert [r.pnl for r in kept.collect()] == [10.0]


def test_drilldown_requests(spark):
    base = scenarios.base_slice(_store(spark))
    requests = requests_df(spark)
    accepted, rejected = drilldown.valid_requests(spark, requests)
    assert rejected == {108: "bad_filter"}
    run = drilldown.run_requests(spark, base, accepted)
    got = {}
    for r in run.results.collect():
        got.setdefault(r.drilldown_request_id, set()).add((r.dim_1, r.scenario_id, r.dim_1_pnl))
    for request_id, _, _, _, expected in GOLDEN_REQUESTS:
        if expected is not None:
            assert got.get(request_id, set()) == expected, request_id
    single = drilldown.drilldown(base, 102, "prodId='SWAP' OR prodId='BOND'", "portFolioId")
    assert {(r.dim_1, r.scenario_id, r.dim_1_pnl) for r in single.collect()} == GOLDEN_REQUESTS[1][4]


def test_mark_processed_flags_only_answered_pending(spark):
    requests = requests_df(spark)
    answered = spark.createDataFrame([(101,), (105,), (106,)], "drilldown_request_id bigint")
    flags = {r.drilldown_request_id: r.processed
             for r in drilldown.mark_processed(requests, answered).collect()}
    assert flags == {101: True, 102: False, 103: False, 104: False, 105: True, 106: True,
                     107: None, 108: False}
