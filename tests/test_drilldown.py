"""Request validation, shared-scan answering, key checks and reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pnlscope.operators import dedup, drilldown, scenarios
from pnlscope.plans import catalog, jobs
from pnlscope.schema import DRILLDOWN_SCHEMA, FACT_SCHEMA
from pnlscope.session import new_work_dir
from pnlscope.sources import tables
from pnlscope.sources.versioned import VersionedTable
from tests.compare import assert_same
from tests.fixtures import requests_df

KEY = ["drilldown_request_id", "dim_1", "scenario_id"]

# Made-up request fragments and the reason each must get.
FRAGMENTS = [
    ("portFolioId = 'A'", "prodId", None),
    ("PORTFOLIOID = 'A'", "upper(prodId)", None),
    ("  ", "prodId", "empty_filter"),
    ("pnl >", "prodId", "bad_filter"),
    ("portFolioId = 'A') OR (1=1", "prodId", "bad_filter"),
    ("rand() < 0.5", "prodId", "unsafe_filter"),
    ("reflect('java.util.UUID', 'randomUUID') IS NOT NULL", "prodId", "unsafe_filter"),
    ("(select max(pnl) from pnl_facts) > 0", "prodId", "unsafe_filter"),
    ("nosuch = 1", "prodId", "bad_filter"),
    ("pnl", "prodId", "bad_filter"),
    ("sum(pnl) > 0", "prodId", "bad_filter"),
    ("true", "", "empty_dim"),
    ("true", "prodId, dealId", "bad_dim"),
    ("true", "sum(pnl)", "bad_dim"),
    ("true", "uuid()", "unsafe_dim"),
    ("true", "nosuch", "bad_dim"),
    ("prodId = 'select'", "prodId", None),
    ("scenarioId = 'abc'", "prodId", None),
]


@pytest.mark.parametrize("filter_text,dim_text,reason", FRAGMENTS)
def test_fragment_reasons(spark, filter_text, dim_text, reason):
    assert drilldown.FragmentChecker(spark).reason(filter_text, dim_text) == reason


def test_validation_query_covers_pending_only(spark, medium):
    out = catalog.request_validation(spark, medium)
    pending = catalog.pending_requests(spark, medium)
    assert out.count() == pending.count()
    assert out.filter(F.col("valid") != F.col("reason").isNull()).count() == 0


def test_batch_equals_one_query_per_request(spark, small):
    base = catalog.base_slice(spark, small)
    requests = tables.requests_table(spark, small)
    accepted, _ = drilldown.valid_requests(spark, requests)
    run = drilldown.run_requests(spark, base, accepted)
    answered = [r for r in accepted if r.request_id in set(run.answered)]
    assert len(answered) + len(run.failed) == len(accepted)
    single = None
    for r in answered:
        one = drilldown.drilldown(base, r.request_id, r.filter_condition, r.drilldown_dim)
        single = one if single is None else single.unionByName(one)
    assert_same(run.results, single.toPandas(), KEY)


def test_failing_request_is_isolated(spark, small):
    base = catalog.base_slice(spark, small)
    good = drilldown.Request(1, "true", "prodId")
    bad = drilldown.Request(2, "scenarioId = 'abc'", "prodId")
    run = drilldown.run_requests(spark, base, [good, bad])
    assert run.failed == [2] and run.answered == [1]


def test_key_violations_find_nulls_and_repeats(spark):
    # Made-up result rows with a repeated key and a null dimension.
    rows = spark.createDataFrame(
        [(1, "a", 1, 1.0), (1, "a", 1, 2.0), (2, None, 1, 3.0), (3, "b", 1, 4.0)],
        "drilldown_request_id bigint, dim_1 string, scenario_id int, dim_1_pnl double")
    bad = {(r.drilldown_request_id, r.dim_1, r.rows) for r in drilldown.key_violations(rows).collect()}
    assert bad == {(1, "a", 2), (2, None, 1)}


def test_job_rerun_replaces_stale_rows_and_is_idempotent(spark, small):
    work = new_work_dir(spark, "test-drilldown")
    store = tables.facts_table(spark, small)
    requests = tables.requests_table(spark, small)
    first = jobs.drilldown_job(spark, store, requests, f"{work}/r", f"{work}/q")
    reasons = {r.drilldown_request_id: r.reason for r in first.rejections(spark).collect()}
    assert reasons == first.rejected and set(reasons).isdisjoint(first.answered)
    again = jobs.drilldown_job(spark, store, requests, f"{work}/r", f"{work}/q")
    assert_same(again.results, first.results.toPandas(), KEY)
    third = jobs.drilldown_job(spark, store, again.requests, f"{work}/r", f"{work}/q")
    assert third.answered == []
    assert_same(third.results, first.results.toPandas(), KEY)
    base = scenarios.base_slice(dedup.dedup_facts(store))
    written = VersionedTable(spark, f"{work}/r", DRILLDOWN_SCHEMA)
    assert third.appended.count() == 0
    assert written.read().filter("dim_1 IS NOT NULL").count() == 0  # earlier answers are not written again
    assert first.results.filter(F.col("dim_1").isNull()).count() == 0
    assert base.count() > 0


def test_rerun_reads_the_rows_that_an_earlier_run_stored(spark):
    # Made-up facts and requests; a deal without a name stays a row of its own, and one fact is stored twice.
    day = dt.datetime(2024, 1, 2)
    fact = lambda deal, pnl: ("2024-01-02", deal, "IRS", "PF", 1, pnl, "BASE", "u", day)
    store = spark.createDataFrame([fact("A", 1.0), fact("A", 1.0), fact(None, 2.0)], FACT_SCHEMA)
    queue = lambda dim: requests_df(spark, [(1, "pnl > 0", dim, False)])
    work = new_work_dir(spark, "test-stored")
    first = jobs.drilldown_job(spark, store, queue("prodId"), f"{work}/r", f"{work}/q")
    # Rows can only come from what the first run stored.
    again = jobs.drilldown_job(spark, store.limit(0), queue("prodId"), f"{work}/r", f"{work}/q", stored=first.base)
    assert [tuple(r) for r in again.results.collect()] == [(1, "IRS", 1, 3.0)]
    # It has no business dates, so this request reads the store.
    other = jobs.drilldown_job(spark, store, queue("busDate"), f"{work}/r", f"{work}/q", stored=first.base)
    assert [tuple(r) for r in other.results.collect()] == [(1, "2024-01-02", 1, 3.0)]


def test_versions_are_read_from_folders(spark):
    table = VersionedTable(spark, new_work_dir(spark, "test-versions=1"), DRILLDOWN_SCHEMA)
    assert table.read_all().count() == 0
    for value in ("old", None):
        table.write(spark.createDataFrame([(1, value, 1, 1.0)], DRILLDOWN_SCHEMA))
    rows = table.read_all()
    assert sorted((r.version, r.dim_1) for r in rows.collect()) == [(1, "old"), (2, None)]
    plan = rows.filter("version = 2")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan  # other versions' files are not opened


def test_nondeterministic_udf_is_unsafe(spark):
    from pyspark.sql.types import DoubleType
    # A made-up nondeterministic function registered under a name no list knows.
    jitter = F.udf(lambda x: x, DoubleType()).asNondeterministic()
    spark.udf.register("jitter", jitter)
    checker = drilldown.FragmentChecker(spark)
    assert checker.reason("jitter(pnl) > 0", "prodId") == "unsafe_filter"
    assert checker.reason("true", "jitter(pnl)") == "unsafe_dim"


def test_fragments_with_comments_and_line_breaks(spark, small):
    base = catalog.base_slice(spark, small)
    # Made-up requests whose texts end in comments or span lines.
    requests = [drilldown.Request(1, "true -- every base row", "prodId -- product"),
                drilldown.Request(2, "  scenarioId <= 30\n  AND pnl > 0  ", "/* month */ substr(busDate,1,7)")]
    checker = drilldown.FragmentChecker(spark)
    assert [checker.reason(r.filter_condition, r.drilldown_dim) for r in requests] == [None, None]
    run = drilldown.run_requests(spark, base, requests)
    assert run.failed == []
    for r in requests:
        one = drilldown.drilldown(base, r.request_id, r.filter_condition, r.drilldown_dim)
        mine = run.results.filter(F.col("drilldown_request_id") == r.request_id)
        assert_same(mine, one.toPandas(), KEY)


def test_answers_of_one_request_are_not_dealt_to_one_task(spark):
    # Made-up answers: the second run takes up request 1 again.
    table = VersionedTable(spark, new_work_dir(spark, "test-large-request"), DRILLDOWN_SCHEMA)
    for value in ("old", "new"):
        answers = spark.createDataFrame([(1, value, 1, 1.0)], DRILLDOWN_SCHEMA)
        table.write(jobs.with_marks(answers, answers))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        results = jobs.drilldown_results(table)
        assert [r.dim_1 for r in results.collect()] == ["new"]
        assert "SortMergeJoin" not in results._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
