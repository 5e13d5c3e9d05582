"""Faults are raised, odd values keep their rows, and results don't depend on the session."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pnlscope import session
from pnlscope.functions.parsing import parse_int
from pnlscope.operators import drilldown, messages
from pnlscope.plans import catalog, jobs
from pnlscope.schema import FACT_SCHEMA
from pnlscope.streaming import ingest


def fact(deal="D1", pnl=1.0, tag="BASE", scenario=1):
    # A made-up P&L row.
    return ("2024-01-02", deal, "IRS", "PF-TEST", scenario, pnl, tag, "u", dt.datetime(2024, 1, 2))


def test_unreadable_store_is_raised_and_not_taken_for_a_bad_request(spark, tmp_path):
    path = str(tmp_path / "store")
    spark.createDataFrame([fact()], FACT_SCHEMA).write.parquet(path)
    base = spark.read.schema(FACT_SCHEMA).parquet(path)
    for part in (tmp_path / "store").glob("part-*"):
        part.write_bytes(b"broken on purpose for this test")
    with pytest.raises(Exception):
        drilldown.run_requests(spark, base, [drilldown.Request(1, "true", "prodId")])


def test_request_failing_on_the_data_is_isolated(spark):
    base = spark.createDataFrame([fact()], FACT_SCHEMA)
    run = drilldown.run_requests(spark, base, [
        drilldown.Request(1, "true", "prodId"), drilldown.Request(2, "CAST(dealId AS INT) > 0", "prodId")])
    assert run.answered == [1] and run.failed == [2]
    assert run.results.count() == 1


@pytest.mark.parametrize("text, reason", [
    ("scenarioId > (VALUES (1))", "unsafe_filter"), ("EXISTS (TABLE pnl_facts)", "unsafe_filter"),
    ("EXISTS (FROM pnl_facts)", "unsafe_filter"), ("scenarioId IN (SELECT 1)", "unsafe_filter"),
    ("`select` = 1", "bad_filter"), ("true AS x", "bad_filter"), ("prodId = 'select'", None)])
def test_filters_with_subqueries_or_aliases_are_refused(spark, text, reason):
    assert drilldown.FragmentChecker(spark).check(text, "filter") == reason


def test_dimension_with_a_subquery_is_refused(spark):
    assert drilldown.FragmentChecker(spark).check("(VALUES (1))", "dim") == "unsafe_dim"


def test_failed_stream_is_raised_even_if_it_ended_before(spark):
    class Ended:
        isActive = False

        def exception(self):
            return RuntimeError("made up for this test")

    with pytest.raises(RuntimeError):
        ingest.supervise(spark, [Ended()])


def test_scenario_followed_by_a_delete_character_is_no_number(spark):
    rows = spark.createDataFrame([("7\x7f",), (" 07\t",), ("+3",), ("7.0",)], "x string")
    assert [r[0] for r in rows.select(parse_int(F.col("x"))).collect()] == [None, 7, 3, None]


def test_empty_tag_survives_compaction(spark, tmp_path):
    store = spark.createDataFrame([fact(tag=""), fact()], FACT_SCHEMA)
    compacted, _ = jobs.compact_fact_store(spark, store, str(tmp_path / "compact"))
    assert sorted(r.baseOrWhatIf for r in compacted.collect()) == ["", "BASE"]


def test_reject_days_do_not_follow_the_session_time_zone(spark, small):
    want = sorted(map(tuple, catalog.reject_summary(spark, small).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert sorted(map(tuple, catalog.reject_summary(spark, small).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cluster_without_a_shared_folder_is_refused(monkeypatch):
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)
        getConf = staticmethod(dict)

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError):
        session.checkpoint_root(Session())
