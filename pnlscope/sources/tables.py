"""Batch readers.

Every reader returns a lazy DataFrame, so filters and column choices made
later reach the Parquet scan (pushed filters, pruned read schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pnlscope.schema import (FACTS_TABLE, LINES_TABLE, MESSAGES_TABLE,
                             REQUESTS_TABLE)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_facts(spark: SparkSession, store: str) -> DataFrame:
    """The whole fact store as it stands: every tag and every stored copy.

    ``store`` is a Parquet folder (or file).  Reading the folder itself, not a
    glob of its files, lets Spark honour the streaming sink's commit log, so
    only committed files are seen.
    """
    return spark.read.parquet(store)


def facts_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FACTS_TABLE)


def messages_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES_TABLE)


def lines_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES_TABLE)


def requests_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REQUESTS_TABLE)


def read_input_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Input files as ``path, line_no, value`` rows, numbered from 1 per file.

    Files are read as ordinary splits, so a large file is spread over many
    tasks.  Line numbers come from a two-level count: each split numbers its
    own lines, and the line counts of the earlier splits of the same file
    (a table of one row per split) give its starting number.  Lines end at a
    line feed only, so a carriage return stays part of its line; the line
    reader drops a UTF-8 byte-order mark at the start of a file.
    """
    raw = (
        spark.read.option("lineSep", "\n").text(paths)
        .select(
            F.input_file_name().alias("path"),
            F.input_file_block_start().alias("block"),
            F.monotonically_increasing_id().alias("seq"),
            "value",
        )
    )
    in_block = Window.partitionBy("path", "block").orderBy("seq")
    numbered = raw.withColumn("pos", F.row_number().over(in_block))
    blocks = numbered.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = blocks.select(
        "path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return numbered.join(starts, ["path", "block"]).select(
        "path", (F.col("before") + F.col("pos")).cast("long").alias("line_no"), "value")


def file_kind(path: F.Column) -> F.Column:
    """``base`` or ``whatif`` from the file name prefix, else null."""
    name = F.element_at(F.split(path, "/"), -1)
    return (
        F.when(name.startswith("base_"), F.lit("base"))
        .when(name.startswith("whatif_"), F.lit("whatif"))
    )


def file_tag(path: F.Column) -> F.Column:
    """Publishing tag of a file: BASE for base_*, WHATIF for whatif_*."""
    kind = file_kind(path)
    return F.when(kind == "base", F.lit("BASE")).when(kind == "whatif", F.lit("WHATIF"))


def scan_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of one kind of input file, ``base`` or ``whatif``, as stored."""
    if kind not in ("base", "whatif"):
        raise ValueError(f"kind must be 'base' or 'whatif', not {kind!r}")
    return lines.filter(file_kind(F.col("path")) == kind).select("path", "line_no", "value")


def pending_requests(requests: DataFrame) -> DataFrame:
    """Requests whose ``processed`` flag is false; true and null are skipped."""
    return requests.filter(F.col("processed") == F.lit(False)).select(
        "drilldown_request_id", "filter_condition", "drilldown_dim", "processed"
    )


def pending_requests_jdbc(spark: SparkSession, url: str, table: str,
                          properties: dict) -> DataFrame:
    """Pending requests read from a database table.

    The ``processed = false`` predicate is pushed to the database by the
    JDBC source, so only pending rows cross the network.
    """
    return pending_requests(spark.read.jdbc(url, table, properties=properties))


def register_views(spark: SparkSession, folder: str, store: str | None = None) -> list[str]:
    """Expose the raw tables (and optionally a fact store) to Spark SQL by name.

    Names resolve case-insensitively, so stored requests and ad hoc SQL may
    spell fact columns freely (``portfolioId`` for ``portFolioId``).
    """
    names = [FACTS_TABLE, MESSAGES_TABLE, LINES_TABLE, REQUESTS_TABLE]
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    if store is not None:
        scan_facts(spark, store).createOrReplaceTempView("fact_store")
        names.append("fact_store")
    return names


# Expected result as SQL (DuckDB dialect): the store exactly as it stands.
SCAN_FACTS_SQL = "SELECT * FROM pnl_facts"
