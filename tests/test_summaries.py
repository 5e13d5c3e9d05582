"""Requests answered from stored totals, and reports over overrides, sessions, dates and scenarios."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from pnlscope.operators import drilldown, scenarios, summaries
from pnlscope.plans import catalog
from pnlscope.schema import BUSINESS_KEY, FACT_SCHEMA
from pnlscope.session import new_work_dir
from pnlscope.sources import tables
from tests.compare import assert_same, duck
from tests.fixtures import requests_df


def test_stored_totals_answer_like_the_facts(spark, small):
    base, requests = catalog.base_slice(spark, small), tables.requests_table(spark, small)
    report = summaries.summary_job(spark, base, requests, new_work_dir(spark, "test-summaries"))
    accepted, _ = drilldown.valid_requests(spark, requests)
    plain = drilldown.run_requests(spark, base, accepted)
    assert_same(report.answers, plain.results.toPandas(), ["drilldown_request_id", "dim_1", "scenario_id"], rel=1e-7)
    routes = {r.drilldown_request_id: r for r in report.routes.collect()}
    assert routes.keys() == set(plain.answered)
    rows = {None: base.count()} | {s: spark.read.parquet(p).count() for s, p in report.paths.items()}
    for r in routes.values():
        summary = tuple(r.summary) if r.summary else None
        able = [s for s in report.paths if set(r.needed) <= set(s) and "pnl" not in r.needed]
        assert r.rows_read == rows[summary] == min((rows[s] for s in able), default=rows[None])
    assert 0 < len(report.paths) <= 5 and sum(r.summary is not None for r in routes.values()) > len(routes) / 2


def test_needed_columns_and_failing_requests(spark):
    # Made-up rows and requests; the third one fails on the data.
    rows = [("2024-01-02", f"D{i}", "IRS", "PF", i % 3, float(i), "BASE", "u", dt.datetime(2024, 1, 2)) for i in range(30)]
    requests = spark.createDataFrame([
        (1, "PORTFOLIOID = 'PF'", "prodId"), (2, "abs(pnl) > 3", "`dealId`"), (3, "CAST(dealId AS INT) > 0", "'x'"),
        (4, "true", "upper(dealId) || prodid")], "drilldown_request_id long, filter_condition string, drilldown_dim string")
    report = summaries.summary_job(spark, spark.createDataFrame(rows, FACT_SCHEMA), requests,
                                   new_work_dir(spark, "test-needed"))
    found = {r[0]: tuple(r)[1:] for r in report.routes.collect()}
    assert found == {1: (["portFolioId", "prodId", "scenarioId"],) * 2 + (3,),
                     2: (["dealId", "pnl", "scenarioId"], None, 30), 4: (["dealId", "prodId", "scenarioId"], None, 30)}
    assert {r.drilldown_request_id for r in report.answers.collect()} == {1, 2, 4}


def test_groups_of_each_column_set_are_counted_apart(spark):
    base = spark.range(600).selectExpr("id % 2 AS a", "id % 3 AS b", "IF(id % 5 = 0, NULL, id % 5) AS c")
    sets = [("a",), ("a", "b"), ("a", "b", "c"), ("c",)]
    assert summaries.group_counts(base, sets) == dict(zip(sets, (2, 6, 30, 5)))
    assert summaries.group_counts(base.limit(0), sets) == dict.fromkeys(sets, 0)
    plan = summaries.numbered_counts(base, sets)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_greedy_choice_equals_trying_every_candidate():
    rng = np.random.default_rng(4)
    sets = [c for n in (1, 2, 3) for c in itertools.combinations("abcde", n)]
    for _ in range(30):
        sizes = {s: int(rng.integers(1, 50)) for s in sets}
        needed = [sets[i] for i in rng.integers(0, len(sets), 12)] + [("a", "pnl")]
        choice, kept = summaries.choose_summaries(needed, sizes, 60), []
        cost = lambda kept: sum(min([sizes[s] for s in kept if set(n) <= set(s)], default=60) for n in needed)
        while len(kept) < 5:
            best = min(((cost([*kept, s]), sizes[s], s) for s in {n for n in needed if "pnl" not in n} - set(kept)),
                       default=(cost(kept),))
            if best[0] >= cost(kept):
                break
            kept.append(best[2])
        assert choice.kept == kept and sum(map(choice.rows_read, needed)) == cost(kept)


def test_choice_counts_only_sets_that_could_be_chosen(monkeypatch):
    rng, counted = np.random.default_rng(5), []
    sets = [c for n in (1, 2, 3, 4) for c in itertools.combinations("abcde", n)]
    for _ in range(30):
        rows = rng.integers(0, rng.integers(1, 9, 5), (200, 5))
        sizes = {s: len(np.unique(rows[:, ["abcde".index(c) for c in s]], axis=0)) for s in sets}
        needed = [sets[i] for i in rng.integers(0, len(sets), 15)] + [("a", "pnl")]
        asked = {}
        monkeypatch.setattr(summaries, "group_counts", lambda base, new: {s: sizes[s] for s in new})
        choice, whole = summaries.choose_counted(None, needed, 200, asked), summaries.choose_summaries(needed, sizes, 200)
        assert choice.kept == whole.kept
        assert [choice.rows_read(n) for n in needed] == [whole.rows_read(n) for n in needed]
        counted.append(len(asked) / len(set(needed[:-1])))
    assert max(counted) <= 1 and sum(counted) < 0.8 * len(counted)


def test_summary_job_without_base_rows(spark):
    # Made-up requests over an empty store.
    requests = requests_df(spark, [(1, "portFolioId = 'PF'", "prodId", False), (2, "pnl > 0", "dealId", False)])
    report = summaries.summary_job(spark, spark.createDataFrame([], FACT_SCHEMA), requests,
                                   new_work_dir(spark, "test-no-rows"))
    assert {r[0]: (r.summary, r.rows_read) for r in report.routes.collect()} == {1: (None, 0), 2: (None, 0)}
    assert report.answers.count() == 0 and report.paths == {}


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_base_versions_match_expected_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = catalog.whatif_base_versions(spark, folder)
    assert_same(got, duck(folder, scenarios.WHATIF_BASE_VERSIONS_SQL), BUSINESS_KEY)
    assert "CartesianProduct" not in got._jdf.queryExecution().executedPlan().toString()
