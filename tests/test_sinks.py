"""Keyed tables: upserts replace, replays change nothing, bad keys are refused."""

from __future__ import annotations

import pytest

from pnlscope import sinks
from pnlscope.plans import catalog
from pnlscope.schema import TOTALS_KEY, TOTALS_SCHEMA
from pnlscope.session import new_work_dir
from pnlscope.sources.versioned import VersionedTable
from tests.compare import assert_same


def _rows(table):
    return {(r.portfolio_id, r.scenario_id): r.sum_pnl for r in table.read().collect()}


def test_upsert_inserts_replaces_and_replays(spark):
    # Made-up totals for two batches of updates.
    table = VersionedTable(spark, f"{new_work_dir(spark, 'test-upsert')}/t", TOTALS_SCHEMA)
    first = spark.createDataFrame([("A", 1, 1.0), ("B", 1, 2.0)], TOTALS_SCHEMA)
    second = spark.createDataFrame([("A", 1, 5.0), ("C", 2, 3.0)], TOTALS_SCHEMA)
    sinks.upsert(table, first, TOTALS_KEY, version=1, base_version=0)
    sinks.upsert(table, second, TOTALS_KEY, version=2, base_version=1)
    expected = {("A", 1): 5.0, ("B", 1): 2.0, ("C", 2): 3.0}
    assert _rows(table) == expected
    # A replayed micro-batch finds its version committed and leaves it.
    sinks.upsert(table, second, TOTALS_KEY, version=2, base_version=1)
    assert _rows(table) == expected and table.versions() == [1, 2]


def test_repeated_or_null_keys_are_refused(spark):
    table = VersionedTable(spark, f"{new_work_dir(spark, 'test-keys')}/t", TOTALS_SCHEMA)
    repeated = spark.createDataFrame([("A", 1, 1.0), ("A", 1, 2.0)],
                                     "portfolio_id string, scenario_id int, sum_pnl double")
    with pytest.raises(sinks.KeyViolation):
        sinks.upsert(table, repeated, TOTALS_KEY)
    assert table.versions() == []


def test_streamed_rate_by_minute_equals_batch(spark, small):
    got = catalog.message_rate_by_minute_stream(spark, small)
    expected = catalog.message_rate_by_minute(spark, small).toPandas()
    assert_same(got, expected, ["window_start"])


def test_publish_counts_every_line(spark, small):
    from pnlscope.plans import jobs
    from pnlscope.sources import tables
    lines = tables.lines_table(spark, small)
    report = jobs.publish_job(spark, lines, f"{new_work_dir(spark, 'test-publish')}/messages")
    assert report.published == lines.count() == report.messages.count()


def test_backfill_appends_only_new_identities(spark, small):
    from pnlscope.plans import jobs
    from pnlscope.sources import tables
    work = new_work_dir(spark, "test-backfill")
    lines = tables.lines_table(spark, small)
    first = jobs.backfill_job(spark, lines, f"{work}/store", f"{work}/rejects").facts
    n = first.count()
    again = jobs.backfill_job(spark, lines, f"{work}/store", f"{work}/rejects2").facts
    assert again.count() == n
    identity = ["busDate", "dealId", "prodId", "portFolioId", "scenarioId", "baseOrWhatIf"]
    assert again.groupBy(*identity).count().filter("count > 1").count() == 0


def test_uncommitted_snapshot_is_not_read(spark):
    table = VersionedTable(spark, f"{new_work_dir(spark, 'test-crash')}/t", TOTALS_SCHEMA)
    # Made-up totals: version 1 commits, version 2 is written without its
    # commit marker, as a crashed writer would leave it.
    table.write(spark.createDataFrame([("A", 1, 1.0)], TOTALS_SCHEMA))
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.createDataFrame([("A", 1, 9.0)], TOTALS_SCHEMA).write.parquet(table.new_path(2))
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert table.versions() == [1]
    assert _rows(table) == {("A", 1): 1.0}


def test_upsert_statement_replaces_values_by_key():
    statement = sinks.upsert_statement("base_aggr", "base_aggr_stage",
                                       ["portfolio_id", "scenario_id", "sum_pnl"], TOTALS_KEY)
    assert statement == (
        'INSERT INTO base_aggr ("portfolio_id", "scenario_id", "sum_pnl") '
        'SELECT "portfolio_id", "scenario_id", "sum_pnl" FROM base_aggr_stage '
        'ON CONFLICT ("portfolio_id", "scenario_id") DO UPDATE SET "sum_pnl" = EXCLUDED."sum_pnl"')
