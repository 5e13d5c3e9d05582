"""Named queries over a folder of the four raw tables.

Each function takes a session and the folder holding ``pnl_facts``,
``pnl_messages``, ``pnl_lines`` and ``drilldown_requests`` (one Parquet table
each) and returns a lazy DataFrame with the columns its report promises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlscope.operators import (activity, dedup, drilldown, messages, quality, rebooking, risk, scenarios,
                                sketches, summaries)
from pnlscope.plans import jobs
from pnlscope.session import new_work_dir
from pnlscope.schema import BASE_TAG, MESSAGES_TABLE
from pnlscope.sources import tables

# --------------------------------------------------------------- store --


def scan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row, all tags and copies."""
    return tables.facts_table(spark, folder)


def dedup_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per identity, earliest stored version."""
    return dedup.dedup_facts(tables.facts_table(spark, folder))


def base_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated rows tagged exactly BASE."""
    return scenarios.base_slice(dedup_facts(spark, folder))


def base_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated BASE rows with only the key columns and the amount.

    Reports that total or rank amounts read this narrower slice, so the scan
    leaves out ``uid`` and the deduplication shuffles less.
    """
    facts = dedup.first_versions(tables.facts_table(spark, folder), ("pnl",))
    return scenarios.base_slice(facts)


def whatif_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated rows tagged exactly WHATIF, amount as ``whatIfPnl``."""
    return scenarios.whatif_slice(dedup_facts(spark, folder))


def _view(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.business_key_view(tables.facts_table(spark, folder))


def whatif_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every base row with its override amount (one grouping of the store)."""
    return scenarios.overlay_join(tables.facts_table(spark, folder))


def whatif_fuse(spark: SparkSession, folder: str) -> DataFrame:
    """Base rows with the override amount wherever one exists."""
    return scenarios.whatif_fuse(whatif_join(spark, folder))


def base_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Base P&L per portfolio and scenario."""
    return scenarios.base_totals(base_amounts(spark, folder))


def whatif_totals(spark: SparkSession, folder: str) -> DataFrame:
    """P&L per portfolio and scenario after the overrides apply."""
    return scenarios.whatif_totals(whatif_fuse(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each what-if stage, one row."""
    return scenarios.stage_counts(tables.facts_table(spark, folder))


def whatif_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Base total, what-if total and change per group."""
    return scenarios.whatif_delta(whatif_join(spark, folder))


def orphan_whatif_rows(spark: SparkSession, folder: str) -> DataFrame:
    """What-if facts that override nothing."""
    return scenarios.orphan_whatif_rows(_view(spark, folder))


def override_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per portfolio: base rows, overrides, zero overrides, orphans."""
    return scenarios.override_coverage(_view(spark, folder))


def totals_by_business_date(spark: SparkSession, folder: str) -> DataFrame:
    """Base totals split by business-date text."""
    return scenarios.totals_by_business_date(base_amounts(spark, folder))


def product_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Base totals at product, portfolio and book level."""
    return scenarios.product_rollup(base_amounts(spark, folder))


# ------------------------------------------------------------- quality --


def unknown_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag spellings other than exactly BASE and WHATIF: stored, never totalled."""
    return quality.unknown_tags(tables.facts_table(spark, folder))


def scenario_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Deal valuations missing some scenarios, which shrink scenario totals."""
    return quality.scenario_coverage(base_amounts(spark, folder))


def deal_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Deals booked under several products or portfolios."""
    return quality.deal_attribute_conflicts(base_amounts(spark, folder))


def stale_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Deals whose latest base valuation lags the book's latest business date."""
    return quality.stale_deals(base_amounts(spark, folder))


def invalid_business_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Business-date texts that are not real YYYY-MM-DD dates."""
    return quality.invalid_business_dates(tables.facts_table(spark, folder))


def identity_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """uid values shared by different identities."""
    return quality.identity_collisions(tables.facts_table(spark, folder))


def portfolio_code_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio codes written several ways that totals keep apart."""
    return quality.portfolio_code_variants(tables.facts_table(spark, folder))


def heavy_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolios holding an outsized share of the stored rows (skew)."""
    return sketches.heavy_portfolios(tables.facts_table(spark, folder))


def approx_distinct_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct deals per portfolio among base rows."""
    return sketches.approx_distinct_deals(base_amounts(spark, folder))


def approx_pnl_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate row-level base P&L quantiles per portfolio."""
    return sketches.approx_pnl_quantiles(base_amounts(spark, folder))


# ---------------------------------------------------------------- risk --


def scenario_pnl_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Each portfolio's base totals as one array indexed by scenario."""
    return risk.scenario_pnl_vector(base_totals(spark, folder))


def worst_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Per portfolio, the five scenarios with the largest base losses."""
    return risk.worst_scenarios(base_totals(spark, folder))


def portfolio_var(spark: SparkSession, folder: str) -> DataFrame:
    """95% scenario value-at-risk per portfolio."""
    return risk.portfolio_var(base_totals(spark, folder))


def totals_history(spark: SparkSession, folder: str) -> DataFrame:
    """Base totals at the end of each day, for audits."""
    return scenarios.totals_history(base_slice(spark, folder))


def book_var_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """What each portfolio adds to the book's value-at-risk."""
    return risk.book_var_contribution(base_totals(spark, folder))


def limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolios that exceed their value-at-risk or loss limit."""
    return risk.limit_breaches(base_totals(spark, folder),
                               tables.read_table(spark, folder, "portfolio_limits"))


def rebooked_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Deals that a second booking system holds under another id."""
    second = tables.read_table(spark, folder, "pnl_parallel_run").withColumn(scenarios.TAG_COLUMN, F.lit(BASE_TAG))
    return rebooking.rebooked_deals(base_amounts(spark, folder), dedup.first_versions(second, ("pnl",)))


def whatif_base_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Which base amount each override was made against, and how often it was corrected since."""
    return scenarios.whatif_base_versions(tables.facts_table(spark, folder), whatif_slice(spark, folder))


def peak_publishing_deals(spark: SparkSession, folder: str) -> DataFrame:
    """The most deals that published at one time on each day, to size the ingest."""
    return activity.peak_open_sessions(deal_publish_sessions(spark, folder))


def rolling_active_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Different deals that each portfolio valued in the last 30 days, from stored daily summaries."""
    return jobs.rolling_active_deals_job(spark, base_amounts(spark, folder),
                                         f"{new_work_dir(spark, 'active-deals')}/sketches")


def representative_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """The ten scenarios that best stand for all others."""
    from pnlscope.operators import models
    return models.representative_scenarios(base_totals(spark, folder))


def drilldown_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored totals each drill-down request reads instead of the facts."""
    return summaries.summary_job(spark, base_slice(spark, folder), tables.requests_table(spark, folder),
                                 new_work_dir(spark, "summaries")).routes


def portfolio_expected_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """95% scenario expected shortfall per portfolio."""
    return risk.portfolio_expected_shortfall(base_totals(spark, folder))


def whatif_var_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How the overrides change each portfolio's 95% value-at-risk."""
    delta = whatif_delta(spark, folder)
    base = delta.select("portfolio_id", "scenario_id", F.col("base_pnl").alias("sum_pnl"))
    whatif = delta.select("portfolio_id", "scenario_id", F.col("whatif_pnl").alias("sum_pnl"))
    return risk.whatif_var_impact(base, whatif)


def scenario_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Scenarios ranked by whole-book base P&L, worst first."""
    return risk.scenario_ranking(base_amounts(spark, folder))


def top_deal_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """In each portfolio's worst scenario, the ten deals losing most."""
    base = base_amounts(spark, folder)
    return risk.top_deal_contributors(base, risk.worst_scenarios(scenarios.base_totals(base)))


def whatif_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Per portfolio, the ten deals whose overrides move P&L most."""
    return risk.whatif_top_movers(whatif_join(spark, folder))


def var_by_business_date(spark: SparkSession, folder: str) -> DataFrame:
    """95% scenario value-at-risk per portfolio and business date."""
    return risk.var_by_business_date(totals_by_business_date(spark, folder))


def pnl_explain(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change per portfolio and scenario, split into new deals,
    dropped deals and revaluation of continuing deals."""
    return risk.pnl_explain(base_amounts(spark, folder))


def daily_pnl_change(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change of base totals per portfolio and scenario."""
    return risk.daily_pnl_change(totals_by_business_date(spark, folder))


def portfolio_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each pair of portfolios across scenarios."""
    return risk.portfolio_correlation(base_totals(spark, folder))


# ------------------------------------------------------ topic and files --


def scan_lines(spark: SparkSession, folder: str, kind: str = "base") -> DataFrame:
    """Lines of one kind of input file, exactly as stored."""
    return tables.scan_lines(tables.lines_table(spark, folder), kind)


def tag_and_key(spark: SparkSession, folder: str, tag: str = "WHATIF") -> DataFrame:
    """Message key and tagged value of every input line."""
    return messages.tag_and_key(tables.lines_table(spark, folder), messages.checked_tag(tag))


def published_count(spark: SparkSession, folder: str) -> DataFrame:
    """Messages a publish run sends per tag."""
    return quality.published_count(tables.lines_table(spark, folder))


def input_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per input file: lines, blank, header, unparsable and repeated lines."""
    return quality.input_file_audit(tables.lines_table(spark, folder))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records decoded to text keys and payloads."""
    return messages.decode_messages(tables.messages_table(spark, folder))


def parse_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records parsed into typed facts (rejects left out)."""
    return messages.parse_facts(tables.messages_table(spark, folder))


def parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records that do not parse, with the reason."""
    return messages.parse_rejects(tables.messages_table(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per partition, UTC day and reason."""
    return messages.reject_summary(tables.messages_table(spark, folder))


def key_value_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose key is not the deal id inside the payload."""
    return messages.key_value_mismatch(tables.messages_table(spark, folder))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Identical key and payload delivered more than once."""
    return messages.redelivered_messages(tables.messages_table(spark, folder))


def conflicting_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Identities resent with different amounts; first arrival kept."""
    return dedup.conflicting_resends(parse_facts(spark, folder))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records over a minute older than their partition had already shown."""
    return messages.late_messages(tables.messages_table(spark, folder))


def partition_offsets_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: counts, offset and time ranges, backward steps."""
    return messages.partition_offsets_summary(tables.messages_table(spark, folder))


def message_rate_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records, payload bytes and rejects per minute (batch form)."""
    return messages.message_rate_by_minute(tables.messages_table(spark, folder))


def deal_publish_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's records grouped into sessions split by 5-minute gaps (batch form)."""
    return messages.deal_publish_sessions(tables.messages_table(spark, folder))


def pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Drill-down requests still waiting to be answered."""
    return tables.pending_requests(tables.requests_table(spark, folder))


# ---------------------------------------------------------- drill-down --


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Pending requests with ``valid`` and the first reason they fail."""
    return drilldown.request_validation(spark, pending_requests(spark, folder))


def drilldown_request(spark: SparkSession, folder: str, request_id: int = 101,
                      filter_condition: str = "portFolioId='PF-MACRO-01'",
                      drilldown_dim: str = "prodId") -> DataFrame:
    """One request answered against the deduplicated base rows."""
    return drilldown.drilldown(base_slice(spark, folder), request_id, filter_condition,
                               drilldown_dim)


def drilldown_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid request of the queue, answered or not, in shared scans."""
    return drilldown.drilldown_batch(spark, base_slice(spark, folder),
                                     tables.requests_table(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Result keys of the batch answers that are null or repeated."""
    return drilldown.key_violations(drilldown_batch(spark, folder))


def _drilldown_run(spark: SparkSession, folder: str) -> jobs.DrilldownReport:
    work = new_work_dir(spark, "drilldown-job")
    return jobs.drilldown_job(spark, tables.facts_table(spark, folder),
                              tables.requests_table(spark, folder),
                              f"{work}/results", f"{work}/requests")


def drilldown_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows appended by one drill-down run over the pending requests."""
    return _drilldown_run(spark, folder).appended


def mark_processed(spark: SparkSession, folder: str) -> DataFrame:
    """The request table after one drill-down run."""
    return _drilldown_run(spark, folder).requests


# ---------------------------------------------------------------- jobs --


def publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages published for every input line, read back from the sink."""
    work = new_work_dir(spark, "publish")
    return jobs.publish_job(spark, tables.lines_table(spark, folder), f"{work}/messages").messages


def backfill_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The fact store after loading the input files into an empty store."""
    work = new_work_dir(spark, "backfill")
    return jobs.backfill_job(spark, tables.lines_table(spark, folder), f"{work}/store",
                             f"{work}/rejects").facts


def republish_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the input lines that the topic lacks, as sent."""
    work = new_work_dir(spark, "republish")
    records = tables.read_table(spark, folder, MESSAGES_TABLE).select("value").unionByName(
        tables.read_table(spark, folder, "pnl_messages_later").select("value"))
    return jobs.republish_missing(spark, tables.lines_table(spark, folder), records,
                                  f"{work}/messages").messages


def restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Base totals as reported and with the latest amounts."""
    work = new_work_dir(spark, "restatement")
    return jobs.restatement_job(spark, tables.facts_table(spark, folder), f"{work}/store")


def clean_facts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fact store with real dates and uniform codes."""
    work = new_work_dir(spark, "clean")
    return jobs.clean_facts_job(spark, tables.facts_table(spark, folder), f"{work}/store",
                                f"{work}/rejects").facts


def whatif_job(spark: SparkSession, folder: str) -> DataFrame:
    """The what-if totals table after one run."""
    work = new_work_dir(spark, "whatif")
    return jobs.whatif_job(spark, tables.facts_table(spark, folder), f"{work}/whatif_aggr").totals


def compaction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and identities per tag before and after compacting the store."""
    work = new_work_dir(spark, "compact-audit")
    store = tables.facts_table(spark, folder)
    compacted, _ = jobs.compact_fact_store(spark, store, f"{work}/store")
    return quality.compaction_audit(store, compacted)


def compact_fact_store(spark: SparkSession, folder: str) -> DataFrame:
    """The compacted store, read back from its new version."""
    work = new_work_dir(spark, "compact")
    return jobs.compact_fact_store(spark, tables.facts_table(spark, folder), f"{work}/store")[0]


# ----------------------------------------------------------- streaming --


def _ingest(spark: SparkSession, folder: str):
    from pnlscope.sources import files
    from pnlscope.streaming import ingest
    from pnlscope.streaming.sources import folder_stream
    paths = ingest.IngestPaths(new_work_dir(spark, "ingest"))
    source = f"{folder.rstrip('/')}/{MESSAGES_TABLE}.parquet"
    partitions = ingest.state_partitions_for(spark, files.size_bytes(spark, source))
    return ingest, paths, folder_stream(
        spark, source, max_bytes_per_trigger=ingest.BYTES_PER_MICRO_BATCH), partitions


def _run_ingest(spark: SparkSession, folder: str):
    ingest, paths, records, partitions = _ingest(spark, folder)
    ingest.run_ingest(spark, records, paths, partitions)
    return ingest.read_outputs(spark, paths)


def ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fact store written by streaming the topic records from the start."""
    return _run_ingest(spark, folder).store


def shared_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """One store fed by the topic, then by input files, then by the resumed topic.

    ``load_no`` tells which of the three loads brought a row.
    """
    from pnlscope.streaming.sources import folder_stream
    ingest, paths, records, partitions = _ingest(spark, folder)
    ingest.run_ingest(spark, records, paths, partitions, load_no=1)
    ingest.backfill(spark, tables.lines_table(spark, folder), paths, 2, partitions)
    both = folder_stream(spark, f"{folder.rstrip('/')}/{MESSAGES_TABLE}{{,_later}}.parquet")
    ingest.run_ingest(spark, both, paths, partitions, load_no=3)
    return ingest.read_store(spark, paths)


def base_totals_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed base totals table kept current by the streaming ingest."""
    return _run_ingest(spark, folder).totals


def stream_base_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running base totals after the whole topic has streamed through."""
    return _run_ingest(spark, folder).totals


def stream_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Totals derived from the fact store the same run wrote."""
    return _run_ingest(spark, folder).totals


def stream_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch, the new totals of the groups it changed."""
    return _run_ingest(spark, folder).changes


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """First arrival per identity and the number of copies it shed."""
    from pnlscope.streaming import running
    _, paths, records, partitions = _ingest(spark, folder)
    return running.run_stream_dedup(spark, records, paths, partitions)


def stream_watermark_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Facts kept by the bounded-state dedup with a one-minute watermark."""
    from pnlscope.streaming import running
    _, paths, records, partitions = _ingest(spark, folder)
    return running.run_watermark_dedup(spark, records, paths, partitions=partitions)


def stream_whatif_totals(spark: SparkSession, folder: str) -> DataFrame:
    """What-if totals kept current as base and override facts stream in."""
    from pnlscope.streaming import running
    ingest, paths, records, partitions = _ingest(spark, folder)
    with ingest.state_partitions(spark, partitions):
        query = ingest.start_fact_query(records, paths)
    ingest.supervise(spark, [query])
    return running.run_whatif_totals(spark, paths, partitions)


def deal_publish_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Publishing sessions per key, computed over the stream."""
    from pnlscope.streaming import running
    _, paths, records, partitions = _ingest(spark, folder)
    return running.run_publish_sessions(spark, records, paths, partitions=partitions)


def message_rate_by_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Records, bytes and rejects per minute, computed over the stream."""
    from pnlscope.streaming import running
    _, paths, records, partitions = _ingest(spark, folder)
    return running.run_rate_by_minute(spark, records, paths, partitions)


# -------------------------------------------------------------- models --


def scenario_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Scenarios clustered by how they hit the portfolios."""
    from pnlscope.operators import models
    return models.scenario_clustering(base_amounts(spark, folder))


def pnl_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Base valuations far from their deal's usual scenario P&L."""
    from pnlscope.operators import models
    return models.pnl_anomalies(base_amounts(spark, folder))
