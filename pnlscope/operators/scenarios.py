"""Base slices, the what-if overlay and scenario totals.

The overlay pairs every base fact with the what-if fact of the same business
key.  Because the identity is the business key plus the tag, deduplication
and pairing can share one grouping: ``business_key_view`` groups the raw
store by business key once and keeps each tag's first stored version side by
side.  One shuffle then serves the dedup, the left join and every count of
the what-if run, instead of a dedup shuffle followed by a self-join of two
store-sized slices.

The step-by-step forms (``base_slice``, ``whatif_slice``, ``whatif_join``,
``whatif_fuse``) are kept for callers that hold slices already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pnlscope.schema import BASE_TAG, BUSINESS_KEY, WHATIF_TAG

TAG_COLUMN = "baseOrWhatIf"


# ------------------------------------------------------------ slices --

def base_slice(facts: DataFrame) -> DataFrame:
    """Rows tagged exactly BASE (case and spaces matter)."""
    return facts.filter(F.col(TAG_COLUMN) == F.lit(BASE_TAG))


def whatif_slice(facts: DataFrame) -> DataFrame:
    """Rows tagged exactly WHATIF, amount renamed ``whatIfPnl``."""
    return facts.filter(F.col(TAG_COLUMN) == F.lit(WHATIF_TAG)).withColumnRenamed("pnl", "whatIfPnl")


def whatif_join(base: DataFrame, overrides: DataFrame) -> DataFrame:
    """Every base row with its override amount, null when there is none.

    Both sides can be as large as the store, so no side is forced to
    broadcast; adaptive execution picks the strategy from runtime sizes.
    """
    return base.select(*BUSINESS_KEY, "pnl").join(
        overrides.select(*BUSINESS_KEY, "whatIfPnl"), BUSINESS_KEY, "left"
    ).select(*BUSINESS_KEY, "pnl", "whatIfPnl")


def whatif_fuse(joined: DataFrame) -> DataFrame:
    """The override replaces the base amount wherever one exists (zero too)."""
    return joined.select(*BUSINESS_KEY, F.coalesce("whatIfPnl", "pnl").alias("pnl"))


# ------------------------------------------------- one-pass overlay --

def business_key_view(store: DataFrame) -> DataFrame:
    """Per business key, the first stored BASE and WHATIF versions.

    Columns: the business key, ``base_pnl``/``base_time`` and
    ``whatif_pnl``/``whatif_time`` (null when the tag is absent), ``rows``
    (stored rows of both tags) and ``tags`` (1 or 2).  Only the two exact
    tags are read; the filter reaches the Parquet scan.
    """
    def first(tag: str):
        return F.min(F.when(F.col(TAG_COLUMN) == F.lit(tag), F.struct("eventTime", "pnl")))

    return (
        store.filter(F.col(TAG_COLUMN).isin(BASE_TAG, WHATIF_TAG))
        .groupBy(*BUSINESS_KEY)
        .agg(first(BASE_TAG).alias("_b"), first(WHATIF_TAG).alias("_w"))
        .select(
            *BUSINESS_KEY,
            F.col("_b.pnl").alias("base_pnl"), F.col("_b.eventTime").alias("base_time"),
            F.col("_w.pnl").alias("whatif_pnl"), F.col("_w.eventTime").alias("whatif_time"),
        )
    )


def whatif_base_versions(facts: DataFrame, overrides: DataFrame) -> DataFrame:
    """Each override with the base amount that was in force when it was published.

    ``facts`` are all stored rows, resends included, and ``overrides`` the
    rows of ``whatif_slice``.  A business key has one override, so the versions
    up to its time and those after it are told apart by the join and folded in
    one aggregation.  Equal versions, and those of one instant, are folded
    before it, so a key that was resent a million times stays spread over its times.
    """
    versions = (facts.filter(F.col(TAG_COLUMN) == F.lit(BASE_TAG))
                .select(*BUSINESS_KEY, F.col("eventTime").alias("at"), "pnl").distinct()
                .groupBy(*BUSINESS_KEY, "at").agg(F.min("pnl").alias("pnl"), F.count("*").alias("n")))
    known = F.col("at") <= F.col("eventTime")
    row = [*BUSINESS_KEY, "whatIfPnl", "eventTime"]
    return (overrides.select(*row).join(versions, BUSINESS_KEY, "left").groupBy(*row)
            .agg(F.max(F.when(known, F.struct("at", "pnl"))).alias("base"),
                 F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("later_versions"))
            .select(*row, F.col("base.pnl").alias("base_pnl"), F.col("base.at").alias("base_time"), "later_versions"))


def overlay_join(store: DataFrame) -> DataFrame:
    """``whatif_join`` of the deduplicated slices, computed in one grouping."""
    return (
        business_key_view(store)
        .filter(F.col("base_pnl").isNotNull() | F.col("base_time").isNotNull())
        .select(*BUSINESS_KEY, F.col("base_pnl").alias("pnl"),
                F.col("whatif_pnl").alias("whatIfPnl"))
    )


# ----------------------------------------------------------- totals --

def scenario_totals(rows: DataFrame, amount: str = "pnl") -> DataFrame:
    """Double sum of an amount per portfolio and scenario, all dates together."""
    return rows.groupBy(
        F.col("portFolioId").alias("portfolio_id"), F.col("scenarioId").alias("scenario_id")
    ).agg(F.sum(F.col(amount).cast("double")).alias("sum_pnl"))


def base_totals(base: DataFrame) -> DataFrame:
    return scenario_totals(base)


def totals_history(base: DataFrame) -> DataFrame:
    """Base totals as they stood at the end of each UTC day on which a group received rows.

    Rows are summed per day before the running sum, so a busy group's window
    holds one row per day.  From the first NaN amount on a group's total is NaN.
    """
    day = F.to_date(F.to_utc_timestamp("eventTime", F.current_timezone()))
    daily = base.groupBy(
        F.col("portFolioId").alias("portfolio_id"), F.col("scenarioId").alias("scenario_id"),
        day.alias("as_of_date"),
    ).agg(F.count(F.lit(1)).alias("facts_added"), F.sum(F.col("pnl").cast("double")).alias("added"))
    so_far = Window.partitionBy("portfolio_id", "scenario_id").orderBy("as_of_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("portfolio_id", "scenario_id", "as_of_date", "facts_added",
                        F.sum("added").over(so_far).alias("sum_pnl"))


def whatif_totals(fused: DataFrame) -> DataFrame:
    return scenario_totals(fused)


def whatif_delta(joined: DataFrame) -> DataFrame:
    """Base total, what-if total and their difference per group.

    Both sums run in one aggregation over the same rows in the same order,
    so a group without overrides has a delta of exactly zero.
    """
    return joined.groupBy(
        F.col("portFolioId").alias("portfolio_id"), F.col("scenarioId").alias("scenario_id")
    ).agg(
        F.sum(F.col("pnl").cast("double")).alias("base_pnl"),
        F.sum(F.coalesce("whatIfPnl", "pnl").cast("double")).alias("whatif_pnl"),
    ).withColumn("delta_pnl", F.col("whatif_pnl") - F.col("base_pnl"))


def totals_by_business_date(base: DataFrame) -> DataFrame:
    """Base totals split by the stored business-date text."""
    return base.groupBy(
        F.col("portFolioId").alias("portfolio_id"),
        F.col("scenarioId").alias("scenario_id"),
        F.col("busDate").alias("bus_date"),
    ).agg(F.sum(F.col("pnl").cast("double")).alias("sum_pnl"))


def product_rollup(base: DataFrame) -> DataFrame:
    """Base totals per scenario by portfolio and product, portfolio, and book."""
    grouped = base.groupingSets(
        [["portFolioId", "prodId", "scenarioId"], ["portFolioId", "scenarioId"], ["scenarioId"]],
        "portFolioId", "prodId", "scenarioId",
    ).agg(F.sum(F.col("pnl").cast("double")).alias("sum_pnl"),
          F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("product"))
             .when(F.col("_gid") == 2, F.lit("portfolio"))
             .otherwise(F.lit("book")))
    return grouped.select(
        level.alias("level"),
        F.col("portFolioId").alias("portfolio_id"),
        F.col("prodId").alias("prod_id"),
        F.col("scenarioId").alias("scenario_id"),
        "sum_pnl",
    )


# ----------------------------------------------------------- counts --

def _other_facts(store: DataFrame) -> DataFrame:
    """Identities with any other tag than the two that count; there are few."""
    return store.filter(~F.col(TAG_COLUMN).isin(BASE_TAG, WHATIF_TAG)).select(
        *BUSINESS_KEY, TAG_COLUMN).distinct()


def stage_counts(store: DataFrame) -> DataFrame:
    """Row counts of every stage of the what-if run, as one row.

    One grouping by business key yields them all: a key has a fact for each
    of the two tags it occurs with, and one with a BASE fact is one joined
    row.  Rows with other tags are counted on the side.
    """
    per_key = store.groupBy(*BUSINESS_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col(TAG_COLUMN) == F.lit(BASE_TAG)) > 0).alias("has_base"),
        (F.count_if(F.col(TAG_COLUMN) == F.lit(WHATIF_TAG)) > 0).alias("has_whatif"),
    )
    per_key = per_key.withColumn("facts", F.col("has_base").cast("int") + F.col("has_whatif").cast("int"))
    per_key = per_key.select("rows", "facts", "has_base", "has_whatif").unionByName(
        _other_facts(store).select(F.lit(0).cast("long").alias("rows"), F.lit(1).alias("facts"),
                                   F.lit(False).alias("has_base"), F.lit(False).alias("has_whatif")))
    base_rows = F.count_if("has_base")
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("store_rows"),
        F.coalesce(F.sum("facts"), F.lit(0)).cast("long").alias("facts"),
        base_rows.alias("base_rows"),
        F.count_if("has_whatif").alias("whatif_rows"),
        base_rows.alias("joined_rows"),
        F.count_if(F.col("has_base") & F.col("has_whatif")).alias("overridden_rows"),
    )


def whatif_run(store: DataFrame) -> DataFrame:
    """Totals and stage counts of a what-if run from one grouping of the store.

    The store is grouped once by business key (all tags), then per portfolio
    and scenario; the result has one row per group with the overlaid
    ``sum_pnl`` and the row counts of each stage.  It is small (one row per
    portfolio and scenario), so the stage counts and the totals table are
    both read from it without touching the store again.
    """
    def first(tag: str):
        return F.min(F.when(F.col(TAG_COLUMN) == F.lit(tag), F.struct("eventTime", "pnl")))

    per_key = store.groupBy(*BUSINESS_KEY).agg(
        first(BASE_TAG).alias("_b"), first(WHATIF_TAG).alias("_w"),
        F.count(F.lit(1)).alias("_rows"))
    facts = F.col("_b").isNotNull().cast("int") + F.col("_w").isNotNull().cast("int")
    per_key = per_key.select("portFolioId", "scenarioId", "_b", "_w", "_rows", facts.alias("_facts")).unionByName(
        _other_facts(store).select("portFolioId", "scenarioId", F.lit(0).cast("long").alias("_rows"),
                                   F.lit(1).alias("_facts")), allowMissingColumns=True)
    has_base, has_whatif = F.col("_b").isNotNull(), F.col("_w").isNotNull()
    fused = F.when(has_base, F.coalesce(F.col("_w.pnl"), F.col("_b.pnl")).cast("double"))
    return per_key.groupBy(
        F.col("portFolioId").alias("portfolio_id"), F.col("scenarioId").alias("scenario_id")
    ).agg(
        F.sum(fused).alias("sum_pnl"),
        F.sum("_rows").alias("store_rows"),
        F.sum("_facts").alias("facts"),
        F.count_if(has_base).alias("base_rows"),
        F.count_if(has_whatif).alias("whatif_rows"),
        F.count_if(has_base & has_whatif).alias("overridden_rows"),
    )


def run_stage_counts(run: DataFrame) -> DataFrame:
    """The one-row stage summary of a ``whatif_run`` result."""
    base_rows = F.coalesce(F.sum("base_rows"), F.lit(0)).cast("long")
    return run.agg(
        F.coalesce(F.sum("store_rows"), F.lit(0)).cast("long").alias("store_rows"),
        F.coalesce(F.sum("facts"), F.lit(0)).cast("long").alias("facts"),
        base_rows.alias("base_rows"),
        F.coalesce(F.sum("whatif_rows"), F.lit(0)).cast("long").alias("whatif_rows"),
        base_rows.alias("joined_rows"),
        F.coalesce(F.sum("overridden_rows"), F.lit(0)).cast("long").alias("overridden_rows"),
    )


def run_totals(run: DataFrame) -> DataFrame:
    """The what-if totals table of a ``whatif_run`` result."""
    return run.filter(F.col("base_rows") > 0).select("portfolio_id", "scenario_id", "sum_pnl")


def orphan_whatif_rows(view: DataFrame) -> DataFrame:
    """What-if facts whose business key has no base fact."""
    return view.filter(F.col("whatif_time").isNotNull() & F.col("base_time").isNull()).select(
        *BUSINESS_KEY, F.col("whatif_pnl").alias("whatIfPnl"), F.col("whatif_time").alias("eventTime"))


def override_coverage(view: DataFrame) -> DataFrame:
    """Per portfolio: base rows, overridden rows, zero overrides, orphans."""
    has_base = F.col("base_time").isNotNull()
    has_whatif = F.col("whatif_time").isNotNull()
    return view.groupBy(F.col("portFolioId").alias("portfolio_id")).agg(
        F.count_if(has_base).alias("base_rows"),
        F.count_if(has_base & has_whatif).alias("overridden_rows"),
        F.count_if(has_base & has_whatif & (F.col("whatif_pnl") == 0)).alias("zero_overrides"),
        F.count_if(has_whatif & ~has_base).alias("orphan_whatifs"),
    )


# Expected results as SQL (DuckDB dialect) over a ``pnl_facts`` view.
_DEDUP = """
WITH facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY busDate, dealId, prodId, portFolioId, scenarioId, baseOrWhatIf
      ORDER BY eventTime, pnl, uid) AS rn
    FROM pnl_facts) WHERE rn = 1),
base AS (SELECT * FROM facts WHERE baseOrWhatIf = 'BASE'),
overrides AS (SELECT * FROM facts WHERE baseOrWhatIf = 'WHATIF'),
joined AS (
  SELECT b.busDate, b.dealId, b.prodId, b.portFolioId, b.scenarioId, b.pnl, w.pnl AS whatIfPnl
  FROM base b LEFT JOIN overrides w
    ON b.busDate = w.busDate AND b.dealId = w.dealId AND b.prodId = w.prodId
   AND b.portFolioId = w.portFolioId AND b.scenarioId = w.scenarioId)
"""

BASE_TOTALS_SQL = _DEDUP + """
SELECT portFolioId AS portfolio_id, scenarioId AS scenario_id, sum(CAST(pnl AS DOUBLE)) AS sum_pnl
FROM base GROUP BY ALL
"""

WHATIF_TOTALS_SQL = _DEDUP + """
SELECT portFolioId AS portfolio_id, scenarioId AS scenario_id,
       sum(CAST(coalesce(whatIfPnl, pnl) AS DOUBLE)) AS sum_pnl
FROM joined GROUP BY ALL
"""

WHATIF_JOIN_SQL = _DEDUP + "SELECT * FROM joined"

STAGE_COUNTS_SQL = _DEDUP + """
SELECT (SELECT count(*) FROM pnl_facts) AS store_rows, (SELECT count(*) FROM facts) AS facts,
       (SELECT count(*) FROM base) AS base_rows, (SELECT count(*) FROM overrides) AS whatif_rows,
       (SELECT count(*) FROM joined) AS joined_rows,
       (SELECT count(*) FROM joined WHERE whatIfPnl IS NOT NULL) AS overridden_rows
"""

ORPHAN_WHATIF_ROWS_SQL = _DEDUP + """
SELECT w.busDate, w.dealId, w.prodId, w.portFolioId, w.scenarioId, w.pnl AS whatIfPnl, w.eventTime
FROM overrides w ANTI JOIN base b
  ON b.busDate = w.busDate AND b.dealId = w.dealId AND b.prodId = w.prodId
 AND b.portFolioId = w.portFolioId AND b.scenarioId = w.scenarioId
"""

TOTALS_BY_BUSINESS_DATE_SQL = _DEDUP + """
SELECT portFolioId AS portfolio_id, scenarioId AS scenario_id, busDate AS bus_date,
       sum(CAST(pnl AS DOUBLE)) AS sum_pnl
FROM base GROUP BY ALL
"""

PRODUCT_ROLLUP_SQL = _DEDUP + """
SELECT CASE grouping(portFolioId, prodId) WHEN 0 THEN 'product' WHEN 1 THEN 'portfolio'
            ELSE 'book' END AS level,
       portFolioId AS portfolio_id, prodId AS prod_id, scenarioId AS scenario_id,
       sum(CAST(pnl AS DOUBLE)) AS sum_pnl
FROM base
GROUP BY GROUPING SETS ((portFolioId, prodId, scenarioId), (portFolioId, scenarioId), (scenarioId))
"""

WHATIF_DELTA_SQL = _DEDUP + """
SELECT portFolioId AS portfolio_id, scenarioId AS scenario_id,
       sum(CAST(pnl AS DOUBLE)) AS base_pnl,
       sum(CAST(coalesce(whatIfPnl, pnl) AS DOUBLE)) AS whatif_pnl,
       sum(CAST(coalesce(whatIfPnl, pnl) AS DOUBLE)) - sum(CAST(pnl AS DOUBLE)) AS delta_pnl
FROM joined GROUP BY ALL
"""

BASE_SLICE_SQL = _DEDUP + "SELECT * FROM base"

WHATIF_SLICE_SQL = _DEDUP + """
SELECT busDate, dealId, prodId, portFolioId, scenarioId, pnl AS whatIfPnl, baseOrWhatIf, uid,
       eventTime
FROM overrides
"""

WHATIF_FUSE_SQL = _DEDUP + """
SELECT busDate, dealId, prodId, portFolioId, scenarioId, coalesce(whatIfPnl, pnl) AS pnl
FROM joined
"""

OVERRIDE_COVERAGE_SQL = _DEDUP + """,
orphans AS (
  SELECT w.* FROM overrides w ANTI JOIN base b
    ON b.busDate = w.busDate AND b.dealId = w.dealId AND b.prodId = w.prodId
   AND b.portFolioId = w.portFolioId AND b.scenarioId = w.scenarioId),
portfolios AS (SELECT portFolioId FROM base UNION SELECT portFolioId FROM overrides)
SELECT p.portFolioId AS portfolio_id,
       (SELECT count(*) FROM joined j WHERE j.portFolioId = p.portFolioId) AS base_rows,
       (SELECT count(*) FROM joined j WHERE j.portFolioId = p.portFolioId
          AND j.whatIfPnl IS NOT NULL) AS overridden_rows,
       (SELECT count(*) FROM joined j WHERE j.portFolioId = p.portFolioId
          AND j.whatIfPnl = 0) AS zero_overrides,
       (SELECT count(*) FROM orphans o WHERE o.portFolioId = p.portFolioId) AS orphan_whatifs
FROM portfolios p
"""

# Each override next to the latest base version that is not after it.
WHATIF_BASE_VERSIONS_SQL = _DEDUP + """,
versions AS (SELECT DISTINCT busDate, dealId, prodId, portFolioId, scenarioId, eventTime AS moment, pnl
             FROM pnl_facts WHERE baseOrWhatIf = 'BASE'),
paired AS (
  SELECT o.busDate, o.dealId, o.prodId, o.portFolioId, o.scenarioId, o.whatIfPnl, o.eventTime, v.moment, v.pnl,
         row_number() OVER (PARTITION BY o.busDate, o.dealId, o.prodId, o.portFolioId, o.scenarioId
                            ORDER BY v.moment <= o.eventTime DESC NULLS LAST, v.moment DESC, v.pnl) AS place,
         count(*) FILTER (v.moment > o.eventTime) OVER (
           PARTITION BY o.busDate, o.dealId, o.prodId, o.portFolioId, o.scenarioId) AS later_versions
  FROM (SELECT busDate, dealId, prodId, portFolioId, scenarioId, pnl AS whatIfPnl, eventTime FROM overrides) o
  LEFT JOIN versions v USING (busDate, dealId, prodId, portFolioId, scenarioId))
SELECT busDate, dealId, prodId, portFolioId, scenarioId, whatIfPnl, eventTime,
       CASE WHEN moment <= eventTime THEN pnl END AS base_pnl, CASE WHEN moment <= eventTime THEN moment END AS base_time,
       later_versions
FROM paired WHERE place = 1
"""
