"""Reading input files and request queues."""

from __future__ import annotations

import os
import tempfile

from pnlscope.sources import tables


def test_input_files_keep_lines_and_number_them_per_file(spark):
    folder = tempfile.mkdtemp(prefix="pnl-lines-")
    os.makedirs(os.path.join(folder, "2024-06-17"))
    # Made-up input files: a header, a line ending in a carriage return,
    # a repeated line and an empty last line.
    base = ("busDate,dealId,prodId,portFolioId,scenarioId,pnl\n"
            + "".join(f"2024-06-17,D{i},IRS,PF-A,{i % 60 + 1},{i}.25\n" for i in range(200))
            + "2024-06-17,D7,IRS,PF-A,8,7.25\r\n2024-06-17,D7,IRS,PF-A,8,7.25\n\n")
    whatif = "2024-06-17,D1,IRS,PF-A,2,1.5\n"
    for name, text in (("base_p000.csv", base), ("whatif_p000.csv", whatif)):
        with open(os.path.join(folder, "2024-06-17", name), "w", newline="") as fh:
            fh.write(text)
    small_splits = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = tables.read_input_files(spark, os.path.join(folder, "*", "*.csv")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", small_splits)
    for name, text in (("base_p000.csv", base), ("whatif_p000.csv", whatif)):
        got = sorted((r.line_no, r.value) for r in rows if r.path.endswith(name))
        expected = list(enumerate(text.split("\n")[:-1], start=1))
        assert got == expected
    kinds = {r.path.rsplit("/", 1)[-1]: r.kind for r in
             tables.scan_lines(spark.createDataFrame(rows), "base")
             .selectExpr("path", "'base' AS kind").collect()}
    assert set(kinds) == {"base_p000.csv"}


def test_pending_requests_skip_true_and_null(spark):
    requests = spark.createDataFrame(
        [(1, "true", "prodId", False), (2, "true", "prodId", True),
         (3, "true", "prodId", None)],
        "drilldown_request_id bigint, filter_condition string, drilldown_dim string, "
        "processed boolean")
    assert [r.drilldown_request_id for r in tables.pending_requests(requests).collect()] == [1]


def test_views_resolve_names_case_insensitively(spark, small):
    tables.register_views(spark, small)
    n = spark.sql("SELECT count(*) FROM pnl_facts WHERE baseOrWhatif = 'BASE' "
                  "AND portfolioId IS NOT NULL").first()[0]
    assert n == tables.facts_table(spark, small).filter("baseOrWhatIf = 'BASE'").count()


def test_command_line_writes_a_query(spark, small):
    from pnlscope.__main__ import main
    from pnlscope.plans import catalog
    from pnlscope.session import new_work_dir
    out = f"{new_work_dir(spark, 'test-cli')}/base_totals"
    assert main(["base_totals", small, "--out", out]) == 0
    from tests.compare import assert_same
    assert_same(spark.read.parquet(out), catalog.base_totals(spark, small).toPandas(),
                ["portfolio_id", "scenario_id"])
