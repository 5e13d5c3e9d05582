"""Physical plans: pushed filters, pruning, no Python in the batch hot path."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pnlscope.plans import catalog, jobs
from pnlscope.session import new_work_dir
from pnlscope.sources import tables


def _scans(plan: str) -> int:
    """Number of file scans in a formatted plan (its numbered node details)."""
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M))


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_base_totals_push_the_tag_filter_and_prune_columns(spark, small):
    plan = _plan(catalog.base_totals(spark, small))
    assert "PushedFilters: [IsNotNull(baseOrWhatIf), EqualTo(baseOrWhatIf,BASE)]" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_whatif_totals_use_one_grouping_of_the_store(spark, small):
    plan = _plan(catalog.whatif_totals(spark, small))
    assert _scans(plan) == 1
    assert "Join" not in plan.split("\n\n(")[0]


def test_compacted_store_prunes_by_tag(spark, small):
    store, version = jobs.compact_fact_store(
        spark, tables.facts_table(spark, small), f"{new_work_dir(spark, 'test-compact')}/store")
    plan = _plan(store.filter("baseOrWhatIf = 'BASE'"))
    # The whole condition is a partition filter: nothing is left to filter after the scan.
    assert "PartitionFilters: [(coalesce(baseOrWhatIf" in plan and "Filter (" not in plan
    again, _ = jobs.compact_fact_store(spark, store, f"{new_work_dir(spark, 'test-compact2')}/s")
    assert again.exceptAll(store).count() == 0 and store.exceptAll(again).count() == 0


def test_drilldown_batch_reads_the_store_once_per_scan(spark, small):
    from pnlscope.operators import drilldown
    base = catalog.base_slice(spark, small)
    reqs = [drilldown.Request(i, "true", d) for i, d in enumerate(["prodId", "dealId", "busDate"])]
    plan = _plan(drilldown._one_scan(base, reqs))
    assert _scans(plan) == 1


def test_compaction_audit_reports_complete(spark, odd):
    rows = catalog.compaction_audit(spark, odd).collect()
    assert rows and all(r.complete for r in rows)
    assert sum(r.rows_before for r in rows) == tables.facts_table(spark, odd).count()
