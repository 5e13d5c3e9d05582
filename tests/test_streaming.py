"""Streaming jobs against their batch definitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pnlscope.operators import dedup, messages, scenarios
from pnlscope.plans import catalog
from tests.compare import assert_same


def _batch_store(spark, folder):
    records = messages.parse_facts(spark.read.parquet(f"{folder}/pnl_messages.parquet"))
    return dedup.first_arrivals(records).drop("copies")


def test_streaming_whatif_totals_equal_batch(spark, small):
    got = catalog.stream_whatif_totals(spark, small)
    store = _batch_store(spark, small)
    expected = scenarios.whatif_totals(scenarios.whatif_fuse(scenarios.overlay_join(store)))
    assert_same(got, expected.toPandas(), ["portfolio_id", "scenario_id"], rel=1e-9)


def test_stream_dedup_counts_copies(spark, small):
    got = catalog.stream_dedup(spark, small)
    records = messages.parse_facts(spark.read.parquet(f"{small}/pnl_messages.parquet"))
    expected = dedup.first_arrivals(records).select(
        "busDate", "dealId", "prodId", "portFolioId", "scenarioId", "baseOrWhatIf", "pnl",
        "eventTime", (F.col("copies") - 1).alias("copies_dropped"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def _late_data_waves(spark):
    base = dt.datetime(2024, 1, 1, 12, 0)
    waves = [[("a", 1, 0), ("b", 2, 10)], [("c", 4, 20)], [("a", 100, 30), ("late", 8, -60)],
             [("d", 16, 40)]]
    frames, offset = [], 0
    for rows in waves:
        values = []
        for ident, pnl, minutes in rows:
            values.append((f"2024-01-01,{ident},P,F,1,{pnl},BASE".encode(), offset,
                           base + dt.timedelta(minutes=minutes)))
            offset += 1
        frames.append(spark.createDataFrame(
            [(None, v, "t", 0, o, ts, 0) for v, o, ts in values],
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int"))
    return frames


def test_the_ingest_runs_no_python_on_its_records(spark, small):
    records = spark.read.parquet(f"{small}/pnl_messages.parquet")
    first = dedup.first_arrivals(messages.parse_records(records).filter("reason IS NULL"))
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "InPandas" not in plan and "InArrow" not in plan and "PythonUDF" not in plan
