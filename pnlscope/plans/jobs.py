"""End-to-end batch jobs: publish, backfill, what-if, drill-down, compaction.

Each job reads its inputs by path, writes its outputs to shared storage and
returns a small report plus lazy DataFrames of what it wrote.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlscope import sinks
from pnlscope.functions.parsing import parsed_columns
from pnlscope.functions.text import business_date, uniform_code
from pnlscope.operators import activity, dedup, drilldown, messages, scenarios
from pnlscope.schema import (BASE_TAG, DRILLDOWN_KEY, DRILLDOWN_SCHEMA, FACT_COLUMNS,
                             FACT_SCHEMA, IDENTITY, REQUEST_SCHEMA,
                             TOTALS_KEY, TOTALS_SCHEMA, WHATIF_TAG)
from pnlscope.session import checkpoint_root, ship_package
from pnlscope.sources import files, tables
from pnlscope.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

CLEAN_CODES = {"deal_id": "dealId", "prod_id": "prodId", "portfolio_id": "portFolioId", "tag": "baseOrWhatIf"}


# ------------------------------------------------------------ publish --

def publish_lines(lines: DataFrame) -> DataFrame:
    """Messages for every line of base_* and whatif_* files.

    Each line is tagged by its file name; headers, blank and malformed lines
    are published too, once per occurrence.
    """
    tag = tables.file_tag(F.col("path"))
    tagged = lines.filter(tag.isNotNull())
    return messages.tag_and_key(tagged, tag)


@dataclass
class PublishReport:
    messages: DataFrame
    published: int


def publish_job(spark: SparkSession, lines: DataFrame, message_folder: str | None = None,
                brokers: str | None = None, topic: str | None = None) -> PublishReport:
    """Publish input lines as keyed, tagged messages and count what was sent.

    Messages go to a Kafka topic when ``brokers`` and ``topic`` are given
    (the key keeps each deal in one partition), and to ``message_folder``
    when that is given; rewriting the same files gives the same messages.
    """
    published = publish_lines(lines)
    if brokers and topic:
        count = sinks.write_messages_kafka(published, brokers, topic)
        if message_folder is None:
            return PublishReport(published, count)
    if message_folder is None:
        raise ValueError("give a message folder, or brokers and a topic")
    count = sinks.write_messages(published, message_folder)
    written = spark.read.parquet(message_folder).select(
        "path", "line_no", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))
    return PublishReport(written, count)


def republish_missing(spark: SparkSession, lines: DataFrame, records: DataFrame,
                      message_folder: str) -> PublishReport:
    """Publish the lines of input files whose message never reached the topic.

    ``records`` are all records of the topic.  A line is delivered if some
    record's value equals its message byte for byte, whatever the key.
    """
    sent = records.select(F.col("value").alias("sent")).filter("sent IS NOT NULL").distinct()
    wanted = publish_lines(lines)
    missing = wanted.join(sent, wanted["value"].cast("binary") == F.col("sent"), "left_anti")
    count = sinks.write_messages(missing, message_folder)
    log.info("%s missing messages sent", count)
    written = spark.read.parquet(message_folder).select(
        "path", "line_no", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))
    return PublishReport(written, count)


# ----------------------------------------------------------- backfill --

@dataclass
class BackfillReport:
    facts: DataFrame
    rejects: DataFrame


def parse_lines(lines: DataFrame, load_time=None) -> DataFrame:
    """Lines of base/what-if files parsed as tagged records, with ``reason``."""
    tag = tables.file_tag(F.col("path"))
    text = F.concat(F.col("value"), F.lit(","), tag)
    event_time = F.current_timestamp() if load_time is None else F.lit(load_time)
    return lines.filter(tag.isNotNull()).select(
        "path", "line_no", *parsed_columns(text, event_time))


def backfill_facts(lines: DataFrame, load_time=None) -> BackfillReport:
    """One fact per identity from input lines; smallest (path, line_no) wins."""
    parsed = parse_lines(lines, load_time)
    good = parsed.filter(F.col("reason").isNull())
    first = good.groupBy(*IDENTITY).agg(
        F.min(F.struct("path", "line_no", "pnl", "uid", "eventTime")).alias("_w"))
    facts = first.select(
        *IDENTITY[:5], F.col("_w.pnl").alias("pnl"), "baseOrWhatIf",
        F.col("_w.uid").alias("uid"), F.col("_w.eventTime").alias("eventTime"))
    rejects = parsed.filter(F.col("reason").isNotNull()).select("path", "line_no", "reason")
    return BackfillReport(facts.select(*FACT_COLUMNS), rejects)


def without_held(new: DataFrame, store: DataFrame) -> DataFrame:
    """``new`` facts without the identities that ``store`` holds.

    A load is usually far smaller than the store: find which of its identities
    the store holds with a semi-join that keeps the store on the streamed side
    (the load's keys can be broadcast), then drop them from the load.
    """
    held = store.select(*IDENTITY).join(new.select(*IDENTITY), IDENTITY, "left_semi")
    return new.join(held.distinct(), IDENTITY, "left_anti")


def backfill_job(spark: SparkSession, lines: DataFrame, store: str, quarantine: str) -> BackfillReport:
    """Load input files straight into the fact store in one batch.

    Identities the store already holds are not appended again (first wins).
    Readers of a folder that a stream writes see only the stream's files, so
    such a store is refused; ``streaming.ingest.backfill`` loads into it.
    """
    if files.exists(spark, f"{store}/_spark_metadata"):
        raise ValueError(f"{store} is written by a stream; use pnlscope.streaming.ingest.backfill")
    report = backfill_facts(lines)
    report.rejects.write.mode("append").parquet(quarantine)
    new = report.facts
    if files.exists(spark, store):
        new = without_held(new, tables.scan_facts(spark, store))
    new.write.mode("append").parquet(store)
    return BackfillReport(spark.read.schema(FACT_SCHEMA).parquet(store),
                          spark.read.parquet(quarantine))


# ------------------------------------------------------------ what-if --

@dataclass
class WhatIfReport:
    totals: DataFrame
    stage_counts: dict
    version: int


def whatif_job(spark: SparkSession, store: DataFrame, totals_root: str,
               jdbc: dict | None = None) -> WhatIfReport:
    """Recompute what-if totals from the store and replace the totals table.

    One pass over the store yields a small per-group result, which is
    checkpointed to shared storage; the stage counts, the key check and the
    table write all read that instead of recomputing the store.  With
    ``jdbc`` (``url``, ``table``, ``properties``) the database table is
    replaced too.
    """
    checkpoint_root(spark)
    run = scenarios.whatif_run(store).checkpoint()
    counts = scenarios.run_stage_counts(run).first().asDict()
    log.info("what-if stage counts: %s", counts)
    table = VersionedTable(spark, totals_root, TOTALS_SCHEMA)
    version = sinks.replace(table, scenarios.run_totals(run), TOTALS_KEY)
    if jdbc is not None:
        # Truncating keeps the database table's key; the rows were checked.
        sinks.jdbc_overwrite(table.read(version), jdbc["url"], jdbc["table"],
                             jdbc.get("properties", {}))
    return WhatIfReport(table.read(version), counts, version)


# --------------------------------------------------------- drill-down --

@dataclass
class DrilldownReport:
    """``base`` holds the deduplicated base rows that the requests read; None if there was none."""
    appended: DataFrame
    results: DataFrame
    requests: DataFrame
    answered: list[int]
    rejected: dict[int, str] = field(default_factory=dict)
    base: DataFrame | None = None

    def rejections(self, spark: SparkSession) -> DataFrame:
        """Rejected pending requests with their reason, to store or alert on."""
        return spark.createDataFrame(sorted(self.rejected.items()),
                                     "drilldown_request_id bigint, reason string")


def with_marks(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """What one run adds to the results: its answers, and for each request it took up a row without values."""
    return answers.unionByName(requests.select("drilldown_request_id"), allowMissingColumns=True)


def drilldown_results(table: VersionedTable) -> DataFrame:
    """The answers of all runs; a request's rows come from the last run that took it up.

    The last runs, one row per request, are sent to every task: a join by
    request would give all answers of a large request to one of them.
    """
    rows = table.read_all()
    last = rows.filter("dim_1 IS NULL").groupBy("drilldown_request_id").agg(F.max("version").alias("version"))
    return rows.filter("dim_1 IS NOT NULL").join(
        F.broadcast(last), ["drilldown_request_id", "version"], "left_semi").select(*DRILLDOWN_SCHEMA.fieldNames())


def answer_requests(spark: SparkSession, store: DataFrame, pending: DataFrame, stored: DataFrame | None = None
                    ) -> tuple[DataFrame, list[int], dict[int, str], DataFrame | None]:
    """Rows that answer the pending requests, the ids answered, the reason of each rejected one, and the base rows read.

    ``stored`` are the base rows that an earlier run over the same store has read.
    """
    accepted, rejected = drilldown.valid_requests(spark, pending)
    base = scenarios.base_slice(dedup.dedup_facts(store))
    run = drilldown.run_requests(spark, base, accepted, stored=stored)
    for request_id in run.failed:
        rejected[request_id] = "failed_on_data"
    null_dims = [r[0] for r in run.results.filter(F.col("dim_1").isNull())
                 .select("drilldown_request_id").distinct().collect()]
    for request_id in null_dims:
        rejected[request_id] = "null_dimension"
    answered = [i for i in run.answered if i not in rejected]
    appended = (run.results.filter(F.col("drilldown_request_id").isin(answered)) if answered
                else spark.createDataFrame([], DRILLDOWN_SCHEMA))
    sinks.check_keys(appended, DRILLDOWN_KEY)
    for request_id, reason in sorted(rejected.items()):
        log.warning("drill-down request %s rejected: %s", request_id, reason)
    return appended, answered, rejected, run.stored


def drilldown_job(spark: SparkSession, store: DataFrame, requests: DataFrame,
                  results_root: str, requests_root: str, stored: DataFrame | None = None) -> DrilldownReport:
    """Answer every pending request, append results, mark answered requests.

    Steps: read pending requests; validate them (invalid ones stay pending
    with a reason); answer the rest in shared scans (requests failing on the
    data stay pending); reject requests whose rows carry a null dimension;
    add the new rows to the results; then write the request snapshot with
    answered requests flagged.  A stop between the two writes leaves the
    answered requests pending, and the rows of the rerun take the place of the
    earlier ones (see ``drilldown_results``).  Earlier results are not
    rewritten, so a run costs what its own requests need.

    A rerun over a store that has not changed can take the ``base`` of the
    earlier report as ``stored``, and then does not deduplicate the store again.
    """
    pending = tables.pending_requests(requests)
    appended, answered, rejected, base = answer_requests(spark, store, pending, stored)

    results_table = VersionedTable(spark, results_root, DRILLDOWN_SCHEMA)
    results_version = results_table.write(with_marks(appended, pending))

    answered_df = spark.createDataFrame([(i,) for i in answered], "drilldown_request_id bigint")
    request_table = VersionedTable(spark, requests_root, REQUEST_SCHEMA)
    marked = drilldown.mark_processed(requests, answered_df)
    request_version = request_table.write(marked)
    return DrilldownReport(
        appended=results_table.read(results_version).filter("dim_1 IS NOT NULL"),
        results=drilldown_results(results_table),
        requests=request_table.read(request_version),
        answered=answered,
        rejected=rejected,
        base=base,
    )


def drilldown_database(spark: SparkSession, store: DataFrame, url: str, requests: str, results: str,
                       properties: dict) -> tuple[list[int], dict[int, str]]:
    """Answer the pending requests of a database table and append the rows to another.

    Returns the ids answered and the reason of each rejected one, which stays
    pending.  A request is flagged after all its rows are written.  Rows that a
    stopped run left of a pending request are deleted first, so a rerun never
    writes a row twice.
    """
    pending = tables.pending_requests_jdbc(spark, url, requests, properties).persist()
    try:
        rows, answered, rejected, _ = answer_requests(spark, store, pending)
        if answered:
            wanted = f'WHERE "drilldown_request_id" IN ({", ".join(str(int(i)) for i in answered)})'
            sinks.jdbc_execute(spark, url, f"DELETE FROM {results} {wanted}", properties)
            sinks.jdbc_append(rows, url, results, properties)
            sinks.jdbc_execute(spark, url, f'UPDATE {requests} SET "processed" = TRUE {wanted}', properties)
    finally:
        pending.unpersist()
    return answered, rejected


# --------------------------------------------------------- compaction --

def compact_fact_store(spark: SparkSession, store: DataFrame, target_root: str) -> tuple[DataFrame, int]:
    """Rewrite the store deduplicated, partitioned by tag, as a new version.

    The rebalance hint lets adaptive execution cut a large tag into evenly
    sized files and merge small ones, instead of one task per tag value;
    sorting within files keeps portfolio and scenario statistics tight for
    pruning.  Readers switch to the new version only once it is committed.
    """
    facts = dedup.dedup_facts(store)
    table = VersionedTable(spark, target_root, FACT_SCHEMA)
    version = table.current_version() + 1
    (facts.hint("rebalance", "baseOrWhatIf")
     .sortWithinPartitions("baseOrWhatIf", "portFolioId", "scenarioId")
     .write.partitionBy("baseOrWhatIf")
     .parquet(table.new_path(version)))
    return read_compacted(spark, target_root, version), version


def read_compacted(spark: SparkSession, target_root: str, version: int | None = None) -> DataFrame:
    """A compacted store version, columns in fact order, tag kept as text.

    A partitioned folder stores an empty tag as null; tags are never null, so
    it is turned back.
    """
    table = VersionedTable(spark, target_root, FACT_SCHEMA)
    version = table.current_version() if version is None else version
    return spark.read.schema(FACT_SCHEMA).parquet(table.path_of(version)).select(
        *FACT_COLUMNS).fillna("", ["baseOrWhatIf"])


# ------------------------------------------------ restated and clean stores --

def restatement_job(spark: SparkSession, store: DataFrame, target: str) -> DataFrame:
    """Base totals with the corrected amounts next to the reported ones.

    The latest version of every base fact is written to ``target`` (a new
    folder) with ``reported_pnl``, the amount of the earliest version, which
    the totals use.  Both come from one grouping of the store.
    """
    versions = store.filter(F.col("baseOrWhatIf") == BASE_TAG).groupBy(*IDENTITY).agg(
        F.min(F.struct("eventTime", "pnl")).alias("first"),
        F.max(F.struct("eventTime", "pnl", "uid")).alias("last"))
    versions.select(*IDENTITY, "last.pnl", "last.uid", "last.eventTime",
                    F.col("first.pnl").alias("reported_pnl")).write.parquet(target)
    return spark.read.parquet(target).groupBy(
        F.col("portFolioId").alias("portfolio_id"), F.col("scenarioId").alias("scenario_id")).agg(
        F.sum(F.col("reported_pnl").cast("double")).alias("reported_pnl"),
        F.sum(F.col("pnl").cast("double")).alias("restated_pnl"),
        F.count_if(F.col("pnl") != F.col("reported_pnl")).alias("corrected_facts"))


# Expected restated totals as SQL (DuckDB dialect) over a ``pnl_facts`` view.
RESTATEMENT_SQL = """
SELECT portFolioId AS portfolio_id, scenarioId AS scenario_id,
       sum(CAST(reported AS DOUBLE)) AS reported_pnl, sum(CAST(restated AS DOUBLE)) AS restated_pnl,
       count(*) FILTER (reported <> restated) AS corrected_facts
FROM (SELECT DISTINCT busDate, dealId, prodId, portFolioId, scenarioId,
             first_value(pnl) OVER (identity ORDER BY eventTime, pnl) AS reported,
             first_value(pnl) OVER (identity ORDER BY eventTime DESC, pnl DESC) AS restated
      FROM pnl_facts WHERE baseOrWhatIf = 'BASE'
      WINDOW identity AS (PARTITION BY busDate, dealId, prodId, portFolioId, scenarioId))
GROUP BY ALL
"""


@dataclass
class CleanReport:
    facts: DataFrame
    rejects: DataFrame


def clean_facts_job(spark: SparkSession, store: DataFrame, target: str, quarantine: str) -> CleanReport:
    """Write a copy of the store with real dates and uniform codes.

    Rows without a usable date or tag go to ``quarantine`` with a reason.
    Rows that become equal are one fact: the earliest version stays, then the
    smaller amount.  Both folders must be new.
    """
    ship_package(spark)
    rows = store.withColumns({
        "bus_date": business_date(F.col("busDate")),
        **{name: uniform_code(F.col(column)) for name, column in CLEAN_CODES.items()}})
    reason = (F.when(F.col("bus_date").isNull(), "bad_date")
              .when(~F.coalesce(F.col("tag").isin(BASE_TAG, WHATIF_TAG), F.lit(False)), "bad_tag"))
    rows = rows.withColumn("reason", reason)
    rows.filter("reason IS NOT NULL").select(*store.columns, "reason").write.parquet(quarantine)
    key = ["bus_date", "deal_id", "prod_id", "portfolio_id", "scenario_id", "tag"]
    (rows.filter("reason IS NULL").withColumnRenamed("scenarioId", "scenario_id")
     .groupBy(*key).agg(F.min(F.struct("eventTime", "pnl")).alias("first"))
     .select(*key, "first.pnl", F.col("first.eventTime").alias("event_time")).write.parquet(target))
    return CleanReport(spark.read.parquet(target), spark.read.parquet(quarantine))


def rolling_active_deals_job(spark: SparkSession, base: DataFrame, target: str, days: int = 30) -> DataFrame:
    """Store one summary of each portfolio's deals per date in a new folder, and count over ``days`` from these.

    ``operators.activity.active_deals_between`` answers any other range from
    the same folder.
    """
    activity.daily_deal_sketches(base, business_date(F.col("busDate"))).write.parquet(target)
    return activity.rolling_active_deals(spark.read.parquet(target), days)
