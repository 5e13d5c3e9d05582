"""Data-quality audits of the store, the topic and the input files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlscope.functions.parsing import reject_reason, trim_edges
from pnlscope.functions.text import (canonical_code, first_field_without_bom,
                                     is_calendar_date)
from pnlscope.schema import BASE_TAG, IDENTITY, WHATIF_TAG
from pnlscope.session import ship_package
from pnlscope.sources.tables import file_kind, file_tag


def unknown_tags(store: DataFrame) -> DataFrame:
    """Tag spellings other than exactly BASE and WHATIF, with their reach."""
    return (
        store.filter(~F.col("baseOrWhatIf").isin(BASE_TAG, WHATIF_TAG))
        .groupBy(F.col("baseOrWhatIf").alias("tag"))
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count_distinct("portFolioId").alias("portfolios"))
    )


def scenario_coverage(base: DataFrame) -> DataFrame:
    """Valuations (date, deal, product, portfolio) missing some scenarios.

    The full scenario set is a scalar computed by Spark as a subquery.
    """
    all_scenarios = base.select(F.count_distinct("scenarioId")).scalar()
    per_valuation = base.groupBy(
        F.col("busDate").alias("bus_date"), F.col("dealId").alias("deal_id"),
        F.col("prodId").alias("prod_id"), F.col("portFolioId").alias("portfolio_id"),
    ).agg(F.count_distinct("scenarioId").alias("scenarios_present"))
    return per_valuation.filter(F.col("scenarios_present") < all_scenarios).withColumn(
        "scenarios_missing", (all_scenarios - F.col("scenarios_present")).cast("long"))


def deal_attribute_conflicts(base: DataFrame) -> DataFrame:
    """Deals booked under more than one product or portfolio."""
    per_deal = base.groupBy(F.col("dealId").alias("deal_id")).agg(
        F.count_distinct("prodId").alias("products"),
        F.count_distinct("portFolioId").alias("portfolios"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_deal.filter((F.col("products") > 1) | (F.col("portfolios") > 1))


def invalid_business_dates(store: DataFrame) -> DataFrame:
    """Distinct business-date texts that are not YYYY-MM-DD calendar dates.

    The date check runs once per distinct text, after the partial
    aggregation has folded the rows.
    """
    per_text = store.groupBy(F.col("busDate").alias("bus_date")).agg(
        F.count(F.lit(1)).alias("rows"))
    return per_text.filter(~is_calendar_date(F.col("bus_date")))


def identity_collisions(store: DataFrame) -> DataFrame:
    """``uid`` values shared by rows of two or more different identities."""
    per_identity = store.groupBy("uid", *IDENTITY).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_identity.groupBy("uid")
        .agg(F.count(F.lit(1)).alias("identities"), F.sum("_n").alias("rows"))
        .filter(F.col("identities") >= 2)
    )


def portfolio_code_variants(store: DataFrame) -> DataFrame:
    """Portfolio codes written several ways that share one canonical form."""
    ship_package(store.sparkSession)
    spellings = store.groupBy("portFolioId").agg(F.count(F.lit(1)).alias("_n"))
    canon = spellings.withColumn("canonical", canonical_code("portFolioId"))
    return (
        canon.groupBy("canonical")
        .agg(F.array_sort(F.collect_set("portFolioId")).alias("variants"),
             F.sum("_n").alias("rows"))
        .filter(F.size("variants") >= 2)
    )


def input_file_audit(lines: DataFrame) -> DataFrame:
    """Per input file: lines, blank, header, unparsable and repeated lines.

    ``bad_lines`` applies the topic parse rules to each line with a comma and
    the file's tag appended, exactly as the publisher would send it.  Lines
    are first folded per file and text, so each distinct line is judged once
    and a file holding a third of all lines is spread over many tasks before
    its per-file totals are summed.
    """
    per_text = lines.groupBy("path", "value").agg(F.count(F.lit(1)).alias("_n"))
    tag = file_tag(F.col("path"))
    message = F.concat(F.col("value"), F.lit(","), tag)
    n = F.col("_n")
    zero = F.lit(0).cast("long")
    return per_text.groupBy("path").agg(
        F.first(file_kind(F.col("path"))).alias("kind"),
        F.sum(n).alias("lines"),
        F.sum(F.when(trim_edges(F.col("value")) == "", n).otherwise(zero)).alias("blank_lines"),
        F.sum(F.when(first_field_without_bom(F.col("value")) == "busDate", n)
              .otherwise(zero)).alias("header_lines"),
        F.sum(F.when(reject_reason(message).isNotNull(), n).otherwise(zero)).alias("bad_lines"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_lines"),
    )


def published_count(lines: DataFrame) -> DataFrame:
    """Messages a publish run sends per tag, every line counted."""
    tag = file_tag(F.col("path"))
    return (
        lines.filter(tag.isNotNull())
        .groupBy(tag.alias("tag"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


# Expected results as SQL (DuckDB dialect) over the raw tables.
UNKNOWN_TAGS_SQL = """
SELECT baseOrWhatIf AS tag, count(*) AS rows, count(DISTINCT portFolioId) AS portfolios
FROM pnl_facts WHERE baseOrWhatIf NOT IN ('BASE', 'WHATIF') GROUP BY baseOrWhatIf
"""

IDENTITY_COLLISIONS_SQL = """
SELECT uid, count(DISTINCT (busDate, dealId, prodId, portFolioId, scenarioId, baseOrWhatIf))
         AS identities, count(*) AS rows
FROM pnl_facts GROUP BY uid
HAVING count(DISTINCT (busDate, dealId, prodId, portFolioId, scenarioId, baseOrWhatIf)) >= 2
"""

INVALID_BUSINESS_DATES_SQL = """
SELECT busDate AS bus_date, count(*) AS rows FROM pnl_facts
WHERE NOT (regexp_full_match(busDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(busDate, '%Y-%m-%d') IS NOT NULL
           AND strftime(try_strptime(busDate, '%Y-%m-%d'), '%Y-%m-%d') = busDate)
GROUP BY busDate
"""

PUBLISHED_COUNT_SQL = """
SELECT CASE WHEN starts_with(string_split(path, '/')[-1], 'base_') THEN 'BASE' ELSE 'WHATIF' END
         AS tag, count(*) AS messages
FROM pnl_lines
WHERE starts_with(string_split(path, '/')[-1], 'base_')
   OR starts_with(string_split(path, '/')[-1], 'whatif_')
GROUP BY 1
"""


INPUT_FILE_AUDIT_SQL = """
WITH judged AS (
  SELECT path, value,
         CASE WHEN starts_with(string_split(path, '/')[-1], 'base_') THEN 'base' ELSE 'whatif' END
           AS kind,
         string_split(value || ',' ||
           CASE WHEN starts_with(string_split(path, '/')[-1], 'base_') THEN 'BASE' ELSE 'WHATIF' END,
           ',') AS f
  FROM pnl_lines),
checked AS (
  SELECT *,
    regexp_replace(f[5], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS s_txt,
    regexp_replace(f[6], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS p_txt
  FROM judged)
SELECT path, any_value(kind) AS kind, count(*) AS lines,
       count(*) FILTER (WHERE regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = '')
         AS blank_lines,
       count(*) FILTER (WHERE string_split(regexp_replace(value, '^\\x{FEFF}', ''), ',')[1] = 'busDate')
         AS header_lines,
       count(*) FILTER (WHERE len(f) <> 7
         OR NOT regexp_full_match(s_txt, '[+-]?[0-9]+') OR TRY_CAST(s_txt AS INTEGER) IS NULL
         OR NOT regexp_full_match(p_txt,
              '[+-]?(NaN|Infinity|([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)')
         OR TRY_CAST(p_txt AS FLOAT) IS NULL) AS bad_lines,
       count(*) - count(DISTINCT value) AS repeated_lines
FROM checked GROUP BY path
"""


def stale_deals(base: DataFrame) -> DataFrame:
    """Deals whose latest base valuation is older than the book's latest date.

    Only well-formed business dates count.  A deal that drops out of the
    latest run vanishes from that date's totals without any error; this
    lists each (deal, product, portfolio) whose last date is behind, with
    the gap in days.  The book's latest date is a scalar subquery.
    """
    dated = base.filter(is_calendar_date(F.col("busDate"))).withColumn(
        "_date", F.to_date("busDate"))
    book = dated.select(F.max("_date")).scalar()
    last = dated.groupBy(
        F.col("dealId").alias("deal_id"), F.col("prodId").alias("prod_id"),
        F.col("portFolioId").alias("portfolio_id"),
    ).agg(F.max("_date").alias("last_bus_date"))
    return last.filter(F.col("last_bus_date") < book).select(
        "deal_id", "prod_id", "portfolio_id", "last_bus_date",
        book.alias("book_bus_date"), F.datediff(book, F.col("last_bus_date")).alias("days_behind"))


STALE_DEALS_SQL = """
WITH facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY busDate, dealId, prodId, portFolioId, scenarioId, baseOrWhatIf
      ORDER BY eventTime, pnl, uid) AS rn
    FROM pnl_facts) WHERE rn = 1),
dated AS (
  SELECT dealId, prodId, portFolioId, CAST(busDate AS DATE) AS d FROM facts
  WHERE baseOrWhatIf = 'BASE' AND regexp_full_match(busDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(busDate, '%Y-%m-%d') IS NOT NULL),
last AS (SELECT dealId, prodId, portFolioId, max(d) AS last_bus_date FROM dated GROUP BY ALL)
SELECT dealId AS deal_id, prodId AS prod_id, portFolioId AS portfolio_id, last_bus_date,
       (SELECT max(d) FROM dated) AS book_bus_date,
       datediff('day', last_bus_date, (SELECT max(d) FROM dated)) AS days_behind
FROM last WHERE last_bus_date < (SELECT max(d) FROM dated)
"""


def compaction_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per tag: rows and identities of a store before and after compaction.

    A compaction keeps exactly one row per identity, so ``rows_after`` must
    equal ``identities_before`` and ``identities_after``; ``complete`` says
    whether it does.  Identities are counted exactly, by grouping.
    """
    def profile(store: DataFrame, suffix: str) -> DataFrame:
        per_identity = store.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("_n"))
        return per_identity.groupBy(F.col("baseOrWhatIf").alias("tag")).agg(
            F.sum("_n").alias(f"rows_{suffix}"),
            F.count(F.lit(1)).alias(f"identities_{suffix}"))

    joined = profile(before, "before").join(profile(after, "after"), "tag", "full")
    counts = ["rows_before", "identities_before", "rows_after", "identities_after"]
    filled = joined.select("tag", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                    for c in counts])
    return filled.withColumn(
        "complete",
        (F.col("rows_after") == F.col("identities_before"))
        & (F.col("identities_after") == F.col("identities_before")))


def _over_base(sql: str) -> str:
    from pnlscope.operators.scenarios import BASE_SLICE_SQL
    return f"WITH base_slice AS ({BASE_SLICE_SQL})\n{sql}"


SCENARIO_COVERAGE_SQL = _over_base("""
SELECT busDate AS bus_date, dealId AS deal_id, prodId AS prod_id, portFolioId AS portfolio_id,
       count(DISTINCT scenarioId) AS scenarios_present,
       (SELECT count(DISTINCT scenarioId) FROM base_slice) - count(DISTINCT scenarioId)
         AS scenarios_missing
FROM base_slice GROUP BY ALL
HAVING count(DISTINCT scenarioId) < (SELECT count(DISTINCT scenarioId) FROM base_slice)
""")

DEAL_ATTRIBUTE_CONFLICTS_SQL = _over_base("""
SELECT dealId AS deal_id, count(DISTINCT prodId) AS products,
       count(DISTINCT portFolioId) AS portfolios, count(*) AS rows
FROM base_slice GROUP BY dealId
HAVING count(DISTINCT prodId) > 1 OR count(DISTINCT portFolioId) > 1
""")
