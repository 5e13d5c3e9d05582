"""Deals booked again under another id, against a comparison of all pairs."""

import os
import random

import duckdb
import pytest

from pnlscope.operators import rebooking
from pnlscope.plans import catalog

AMOUNTS = "busDate string, dealId string, scenarioId int, pnl double"


def all_pairs(folder):
    con = duckdb.connect()
    for name in ("pnl_facts", "pnl_parallel_run"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return {row[:3]: row[3] for row in con.execute(rebooking.REBOOKED_DEALS_SQL).fetchall()}


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_close_pairs_are_found(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = catalog.rebooked_deals(spark, folder).collect()
    found, want = {tuple(r)[:3]: r.difference for r in rows}, all_pairs(folder)
    assert len(rows) == len(found) and found.keys() <= want.keys()
    assert all(abs(found[pair] - want[pair]) < 1e-9 for pair in found)
    close = {pair for pair, difference in want.items() if difference <= 0.02}
    assert close and len(close & found.keys()) >= 0.95 * len(close)


def test_planted_deals_with_missing_scenarios(spark):
    # Made-up deals: few large amounts among many small ones, each side without ten scenarios.
    rng = random.Random(5)
    old, new = [], []
    for deal in range(300):
        pnl = {s: rng.gauss(0, 1) ** 3 * 1000 for s in range(60)}
        old += [("d", f"O{deal}", s, pnl[s]) for s in rng.sample(range(60), 50)]
        new += [("d", f"N{deal}", s, pnl[s] * rng.gauss(1, 0.01)) for s in rng.sample(range(60), 50)]
    found = rebooking.rebooked_deals(spark.createDataFrame(old, AMOUNTS), spark.createDataFrame(new, AMOUNTS)).collect()
    assert all(r.old_deal_id[1:] == r.new_deal_id[1:] for r in found)
    assert len(found) >= 0.95 * 300


def test_what_matches_nothing(spark):
    # Made-up deals: all zero, the opposite sign, too few scenarios, infinite amounts, another date.
    def deal(name, value, count=20, date="d"):
        return [(date, name, s, value) for s in range(count)]

    old = spark.createDataFrame(deal("zero", 0.0) + deal("five", 5.0) + deal("short", 7.0, 19)
                                + deal("endless", float("inf")) + deal("moved", 9.0), AMOUNTS)
    new = spark.createDataFrame(deal("zero2", 0.0) + deal("minus", -5.0) + deal("same", 5.0) + deal("short2", 7.0, 19)
                                + deal("endless2", float("inf")) + deal("moved2", 9.0, 20, "e"), AMOUNTS)
    assert [tuple(r) for r in rebooking.rebooked_deals(old, new).collect()] == [("d", "five", "same", 0.0)]
    assert rebooking.rebooked_deals(old.limit(0), new).count() == 0
