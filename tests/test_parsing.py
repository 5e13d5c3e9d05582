"""Parse rules on edge cases (made-up records)."""

from __future__ import annotations

import math

import pytest

from pnlscope.operators import dedup, messages
from tests.fixtures import messages_df

CASES = [
    ("d,D1,P,F, 7 , 1.5 ,BASE", None, 7, 1.5),
    ("d, D1,P,F,7,1.5,BASE", None, 7, 1.5),
    ("d,D1,P,F,7,1e3,BASE", None, 7, 1000.0),
    ("d,D1,P,F,7,16777217,BASE", None, 7, 16777216.0),
    ("d,D1,P,F,7,NaN,BASE", None, 7, float("nan")),
    ("d,D1,P,F,+07,-Infinity,BASE", None, 7, float("-inf")),
    ("d,D1,P,F,7,\t2.5\r,BASE", None, 7, 2.5),
    ("busDate,dealId,prodId,portFolioId,scenarioId,pnl,BASE", "bad_scenario", None, None),
    ("d,D1,P,F,7.0,1.5,BASE", "bad_scenario", None, None),
    ("d,D1,P,F,2147483648,1.5,BASE", "bad_scenario", None, None),
    ("d,D1,P,F,7,,BASE", "bad_pnl", None, None),
    ("d,D1,P,F,7,1.5f,BASE", "bad_pnl", None, None),
    ("d,D1,P,F,7,inf,BASE", "bad_pnl", None, None),
    ("d,D1,P,F,7,1.5", "field_count", None, None),
    ("d,D1,P,F,7,1.5,x,BASE", "field_count", None, None),
    ("d,D1,P,F,7,1.5,BASE,", "field_count", None, None),
    (None, "null_value", None, None),
]


@pytest.mark.parametrize("value,reason,scenario,pnl", CASES)
def test_parse_rules(spark, value, reason, scenario, pnl):
    row = messages.parse_records(messages_df(spark, [value], keys=["D1"])).first()
    assert row.reason == reason
    if reason is None:
        assert row.scenarioId == scenario
        assert (math.isnan(row.pnl) and math.isnan(pnl)) or row.pnl == pnl


def test_facts_and_rejects_partition_the_records(spark):
    values = [c[0] for c in CASES]
    df = messages_df(spark, values, keys=["D1"] * len(values))
    facts, rejects = messages.parse_facts(df), messages.parse_rejects(df)
    assert facts.count() + rejects.count() == len(values)
    assert not facts.select("offset").intersect(rejects.select("offset")).collect()


def test_uid_collision_keeps_both_and_padded_scenario_keeps_first(spark):
    values = ["d,D1,P,PF1,11,1.0,BASE", "d,D1,P,PF11,1,2.0,BASE",
              "d,D1,P,F,1,1.0,BASE", "d,D1,P,F,01,2.0,BASE"]
    store = dedup.first_arrivals(messages.parse_facts(messages_df(spark, values)))
    rows = {(r.portFolioId, r.scenarioId): r.pnl for r in store.collect()}
    assert rows == {("PF1", 11): 1.0, ("PF11", 1): 2.0, ("F", 1): 1.0}


def test_first_arrival_prefers_partition_order_then_time(spark):
    import datetime as dt
    late = dt.datetime(2018, 1, 1)
    a = messages_df(spark, ["d,D1,P,F,1,1.0,BASE", "d,D1,P,F,1,2.0,BASE"], partition=0,
                    start=dt.datetime(2018, 1, 2), step_s=-3600)
    b = messages_df(spark, ["d,D1,P,F,1,3.0,BASE"], partition=1, start=late)
    store = dedup.first_arrivals(messages.parse_facts(a.unionByName(b)))
    # Partition 0's first record (offset 0) is its candidate even though
    # offset 1 is older; partition 1's candidate is older still and wins.
    assert [r.pnl for r in store.collect()] == [3.0]
    only_a = dedup.first_arrivals(messages.parse_facts(a))
    assert [r.pnl for r in only_a.collect()] == [1.0]


def test_conflicting_resends_follow_arrival_order(spark):
    import datetime as dt
    # Made-up resends: partition 0 sends 1.0 then 2.0 (older timestamp),
    # partition 1 sends 3.0 earlier than both; a second identity never conflicts.
    a = messages_df(spark, ["d,D1,P,F,1,1.0,BASE", "d,D1,P,F,1,2.0,BASE", "d,D2,P,F,1,5.0,BASE"],
                    partition=0, start=dt.datetime(2018, 1, 2), step_s=-60)
    b = messages_df(spark, ["d,D1,P,F,1,3.0,BASE", "d,D2,P,F,1,5.0,BASE"], partition=1,
                    start=dt.datetime(2018, 1, 1))
    rows = dedup.conflicting_resends(messages.parse_facts(a.unionByName(b))).collect()
    assert [(r.dealId, r.versions, r.kept_pnl, r.last_pnl) for r in rows] == [("D1", 3, 3.0, 2.0)]


def test_strict_parsing_stops_on_a_reject(spark):
    from pyspark.errors import PySparkException
    df = messages_df(spark, ["d,D1,P,F,7,1.5,BASE", "d,D1,P,F,7.0,1.5,BASE"], keys=["D1", "D1"])
    assert messages.parse_records(df, strict=False).count() == 2
    with pytest.raises(PySparkException, match="bad_scenario"):
        messages.parse_records(df, strict=True).collect()
    ok = messages_df(spark, ["d,D1,P,F,7,1.5,BASE"], keys=["D1"])
    assert messages.parse_records(ok, strict=True).count() == 1
