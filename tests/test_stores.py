"""Stores that several loads share, and the copies made of them."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pnlscope.operators import dedup, messages, risk, scenarios
from pnlscope.plans import catalog, jobs
from pnlscope.schema import FACT_COLUMNS, FACT_SCHEMA, IDENTITY
from pnlscope.session import new_work_dir
from tests.compare import assert_same

DAY = dt.datetime(2024, 1, 2)


def _fact(deal="D1", pnl=1.0, tag="BASE", date="2024-01-02", portfolio="P", hours=0):
    return (date, deal, "X", portfolio, 1, pnl, tag, "u", DAY + dt.timedelta(hours=hours))


def test_shared_store_holds_each_identity_of_its_loads_once(spark, small):
    store = catalog.shared_store_job(spark, small).toPandas()
    first = catalog.ingest_job(spark, small).toPandas()
    assert not store.duplicated(IDENTITY).any()
    assert set(store["load_no"]) == {1, 2, 3}
    assert_same(spark.createDataFrame(store[store["load_no"] == 1][FACT_COLUMNS], FACT_SCHEMA), first, IDENTITY)
    later = messages.parse_facts(spark.read.parquet(f"{small}/pnl_messages_later.parquet"))
    files = jobs.backfill_facts(spark.read.parquet(f"{small}/pnl_lines.parquet")).facts
    every = pd.concat([first[IDENTITY], files.select(*IDENTITY).toPandas(),
                       later.select(*IDENTITY).toPandas()]).drop_duplicates()
    assert len(every) == len(store)


def test_republished_lines_complete_the_topic(spark, small):
    sent = catalog.republish_missing_job(spark, small)
    lines = spark.read.parquet(f"{small}/pnl_lines.parquet")
    values = {bytes(r[0]) for t in ("pnl_messages", "pnl_messages_later")
              for r in spark.read.parquet(f"{small}/{t}.parquet").select("value").collect() if r[0] is not None}
    wanted = [tuple(r) for r in jobs.publish_lines(lines).select("path", "line_no", "key", "value").collect()
              if r["value"].encode() not in values]
    assert sorted(map(repr, wanted)) == sorted(repr(tuple(r)) for r in sent.select(
        "path", "line_no", "key", "value").collect())
    again = jobs.republish_missing(spark, lines, spark.read.parquet(f"{small}/pnl_messages.parquet").select(
        "value").unionByName(spark.read.parquet(f"{small}/pnl_messages_later.parquet").select("value")).unionByName(
        sent.select(F.col("value").cast("binary").alias("value"))), new_work_dir(spark, "again") + "/m")
    assert again.published == 0


def test_restated_totals_use_the_latest_amount(spark):
    nan = float("nan")
    store = spark.createDataFrame([_fact(pnl=1.0), _fact(pnl=5.0, hours=2), _fact(pnl=9.0, hours=1),
                                   _fact("D2", 10.0), _fact("D3", nan, portfolio="Q"),
                                   _fact("D3", nan, portfolio="Q", hours=1), _fact(pnl=7.0, tag="WHATIF")], FACT_SCHEMA)
    rows = {r["portfolio_id"]: tuple(r)[2:] for r in jobs.restatement_job(
        spark, store, new_work_dir(spark, "restated") + "/s").collect()}
    assert rows["P"] == (11.0, 15.0, 1)
    assert rows["Q"][2] == 0 and rows["Q"][0] != rows["Q"][0]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_restated_totals_match_sql(spark, folder, request):
    import duckdb
    path = request.getfixturevalue(folder)
    db = duckdb.connect()
    db.execute(f"CREATE VIEW pnl_facts AS SELECT * FROM read_parquet('{path}/pnl_facts.parquet')")
    assert_same(catalog.restatement_job(spark, path), db.execute(jobs.RESTATEMENT_SQL).df(),
                ["portfolio_id", "scenario_id"])


def test_clean_facts_join_spellings_and_keep_the_earliest(spark):
    """Made-up spellings of one fact, and rows that no clean fact can hold."""
    store = spark.createDataFrame([
        _fact("dé", 3.0, "base", "20240102", "p ", 1), _fact("Dé", 2.0, "BASE ", "2024/01/02", "P", 0),
        _fact("DÉ", 1.0, date="2024-01-02", hours=2), _fact(date="2024-02-30"), _fact(date="2024-0102"),
        _fact(date="0000-01-01"), _fact(date="2024-01-02\n"), _fact(tag="OTHER")], FACT_SCHEMA)
    work = new_work_dir(spark, "clean-test")
    done = jobs.clean_facts_job(spark, store, f"{work}/s", f"{work}/r")
    assert [tuple(r) for r in done.facts.collect()] == [
        (dt.date(2024, 1, 2), "DÉ", "X", "P", 1, "BASE", 2.0, DAY)]
    assert sorted(r["reason"] for r in done.rejects.collect()) == ["bad_date"] * 4 + ["bad_tag"]


def test_book_contribution_against_plain_sums(spark, small):
    totals = scenarios.base_totals(dedup.dedup_facts(spark.read.parquet(f"{small}/pnl_facts.parquet"))
                                   .filter("baseOrWhatIf = 'BASE'"))
    odd = spark.createDataFrame([("A", 1, -5.0), ("A", 2, 3.0), ("B", 2, -1.0), ("C", 3, float("nan"))],
                                "portfolio_id string, scenario_id int, sum_pnl double")
    alone = odd.filter("portfolio_id = 'A'")
    for table in (totals, odd, alone):
        rows = table.toPandas().dropna(subset="sum_pnl")

        def var(values):
            values = sorted(values)
            return -values[max(1, -(-len(values) // 20)) - 1] if values else None

        book = var(rows.groupby("scenario_id")["sum_pnl"].sum())
        for got in risk.book_var_contribution(table).collect():
            others = rows[rows["portfolio_id"] != got["portfolio_id"]]
            own = rows[rows["portfolio_id"] == got["portfolio_id"]]
            assert got["own_var_95"] == pytest.approx(var(own["sum_pnl"]))
            assert got["book_var_95"] == pytest.approx(book)
            rest = var(others.groupby("scenario_id")["sum_pnl"].sum())
            assert got["rest_var_95"] == (rest if rest is None else pytest.approx(rest))
