"""Risk views over scenario totals.

Inputs are totals per portfolio and scenario, so groups are bounded by the
number of scenarios.  The one input that is not, deal-level P&L inside a
portfolio, goes through ``top_k``, which ranks in two rounds: first inside
hash buckets of the group, then over the bucket winners only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CONFIDENCE = 0.95


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          rank_name: str = "rank", spread_by: str | None = None,
          buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k.

    With ``spread_by``, each group is first cut into ``buckets`` by a hash of
    that column and only each bucket's first ``k`` rows go on to the final
    ranking, so a group holding a third of the data never lands whole in a
    single task.  ``order`` must end in a unique tie-breaker.
    """
    if spread_by is not None:
        bucket = F.pmod(F.xxhash64(spread_by), F.lit(buckets))
        w1 = Window.partitionBy(*group, bucket.alias("_bucket")).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k).drop("_r1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def scenario_pnl_vector(totals: DataFrame) -> DataFrame:
    """Each portfolio's totals as one array indexed by scenario 1..M.

    M, the largest scenario id, is a scalar subquery; a portfolio holds at
    most one total per scenario, so each collected list is bounded by M.
    """
    m = totals.select(F.max("scenario_id")).scalar()
    positive = F.col("scenario_id") >= 1
    per_portfolio = totals.groupBy("portfolio_id").agg(
        F.map_from_entries(F.collect_list(
            F.when(positive, F.struct("scenario_id", "sum_pnl")))).alias("_m"),
        F.count(F.when(positive, F.col("sum_pnl"))).alias("scenarios"),
    )
    indices = F.when(m >= 1, F.sequence(F.lit(1), m)).otherwise(F.array().cast("array<int>"))
    # Positions are materialised as a column first: Spark evaluates the
    # scalar subquery once, outside the per-element lambda.
    with_positions = per_portfolio.withColumn("_idx", indices)
    return with_positions.select(
        "portfolio_id",
        "scenarios",
        F.transform("_idx", lambda i: F.col("_m")[i]).alias("pnl_by_scenario"),
    )


def worst_scenarios(totals: DataFrame, k: int = 5) -> DataFrame:
    """Per portfolio, the ``k`` scenarios with the lowest totals."""
    ranked = top_k(totals, ["portfolio_id"], [F.col("sum_pnl").asc(), F.col("scenario_id").asc()], k)
    return ranked.select("portfolio_id", F.col("rank").cast("int").alias("rank"),
                         "scenario_id", "sum_pnl")


def _tail(totals: DataFrame, confidence: float, group: tuple[str, ...] = ("portfolio_id",),
          amount: str = "sum_pnl", tie: str = "scenario_id") -> DataFrame:
    """Numbered non-NaN totals with n and k = max(1, ceil((1-c) * n))."""
    finite = totals.filter(~F.isnan(amount))
    w_all = Window.partitionBy(*group)
    w_ord = Window.partitionBy(*group).orderBy(amount, tie)
    n = F.count(F.lit(1)).over(w_all)
    # Rounded before the ceiling so that 0.05 * 20 is 1, not 1.0000000000000002.
    k = F.greatest(F.lit(1), F.ceil(F.round(F.lit(1.0 - confidence) * n, 9)))
    return finite.select(*group, F.col(amount).alias("sum_pnl"),
                         F.row_number().over(w_ord).alias("_i"), n.alias("n"), k.alias("k"))


def portfolio_var(totals: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Scenario value-at-risk: the negated k-th smallest total."""
    tail = _tail(totals, confidence)
    return tail.filter(F.col("_i") == F.col("k")).select(
        "portfolio_id", F.col("n").cast("long").alias("scenarios"),
        (-F.col("sum_pnl")).alias("var_95"))


def book_var_contribution(totals: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Value-at-risk of each portfolio, of the whole book, and of the book without the portfolio.

    Works on totals, so a scenario holds one row per portfolio.  The total of
    the others is summed from their rows, not by subtraction, which would
    leave rounding errors of large amounts in it.
    """
    totals = totals.filter(~F.isnan("sum_pnl"))
    book = totals.groupBy("scenario_id").agg(F.sum("sum_pnl").alias("sum_pnl"))
    order = Window.partitionBy("scenario_id").orderBy("portfolio_id")
    before = F.sum("sum_pnl").over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.sum("sum_pnl").over(order.rowsBetween(1, Window.unboundedFollowing))
    others = totals.select("portfolio_id", "scenario_id", F.when(
        before.isNotNull() | after.isNotNull(),
        F.coalesce(before, F.lit(0.0)) + F.coalesce(after, F.lit(0.0))).alias("others"))
    # A scenario in which the portfolio has no row keeps the book's total.
    scenarios = book.select(F.collect_list(F.struct("scenario_id", "sum_pnl"))).scalar()
    rest = (totals.select("portfolio_id").distinct().withColumn("all", scenarios)
            .select("portfolio_id", F.explode("all").alias("b"))
            .select("portfolio_id", "b.scenario_id", F.col("b.sum_pnl").alias("book"))
            .join(others.withColumn("own", F.lit(True)), ["portfolio_id", "scenario_id"], "left")
            .select("portfolio_id", "scenario_id",
                    F.when(F.col("own"), F.col("others")).otherwise(F.col("book")).alias("sum_pnl"))
            .filter("sum_pnl IS NOT NULL"))
    whole = portfolio_var(book.withColumn("portfolio_id", F.lit("")), confidence)
    return (portfolio_var(totals, confidence)
            .join(portfolio_var(rest, confidence).select("portfolio_id", F.col("var_95").alias("rest_var_95")),
                  "portfolio_id", "left")
            .select("portfolio_id", F.col("var_95").alias("own_var_95"),
                    whole.select("var_95").scalar().alias("book_var_95"), "rest_var_95"))


def limit_breaches(totals: DataFrame, limits: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Portfolios whose value-at-risk or loss in the worst scenario exceeds its limit.

    ``limits`` holds ``portfolio_id, var_limit, loss_limit``; codes must match
    exactly.  A null or NaN limit is never exceeded, and equal is no breach.
    """
    worst = totals.filter(~F.isnan("sum_pnl")).groupBy("portfolio_id").agg(
        (-F.min("sum_pnl")).alias("worst_loss"))

    def breached(value: str, limit: str) -> F.Column:
        # NaN counts as larger than any number, so a NaN limit is never exceeded.
        return F.coalesce(F.col(value) > F.col(limit), F.lit(False))

    return (portfolio_var(totals, confidence).join(worst, "portfolio_id")
            .join(limits.select("portfolio_id", "var_limit", "loss_limit"), "portfolio_id")
            .select("portfolio_id", "var_95", "var_limit", breached("var_95", "var_limit").alias("var_breached"),
                    "worst_loss", "loss_limit", breached("worst_loss", "loss_limit").alias("loss_breached"))
            .filter("var_breached OR loss_breached"))


def var_by_business_date(by_date: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Scenario value-at-risk per portfolio and business date.

    The same rule as ``portfolio_var`` applied to each date's scenario totals,
    which shows how a book's tail risk moves from day to day.
    """
    tail = _tail(by_date, confidence, group=("portfolio_id", "bus_date"))
    return tail.filter(F.col("_i") == F.col("k")).select(
        "portfolio_id", "bus_date", F.col("n").cast("long").alias("scenarios"),
        (-F.col("sum_pnl")).alias("var_95"))


def portfolio_expected_shortfall(totals: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Expected shortfall: the negated mean of the k smallest totals."""
    tail = _tail(totals, confidence)
    return tail.filter(F.col("_i") <= F.col("k")).groupBy("portfolio_id").agg(
        F.first("n").cast("long").alias("scenarios"),
        (-F.avg("sum_pnl")).alias("es_95"))


def whatif_var_impact(base_totals: DataFrame, whatif_totals: DataFrame) -> DataFrame:
    """Base and what-if value-at-risk per portfolio and their change."""
    base = portfolio_var(base_totals).select("portfolio_id", F.col("var_95").alias("base_var_95"))
    whatif = portfolio_var(whatif_totals).select("portfolio_id",
                                                 F.col("var_95").alias("whatif_var_95"))
    return base.join(whatif, "portfolio_id", "full").withColumn(
        "change", F.col("whatif_var_95") - F.col("base_var_95"))


def scenario_ranking(base: DataFrame) -> DataFrame:
    """Scenarios ranked by whole-book base P&L, worst first (1, 2, 2, 4).

    The ranking runs over one row per scenario.
    """
    per_scenario = base.groupBy(F.col("scenarioId").alias("scenario_id")).agg(
        F.sum(F.col("pnl").cast("double")).alias("book_pnl"),
        F.count_distinct("portFolioId").alias("portfolios"),
    )
    return per_scenario.select(
        "scenario_id", "book_pnl",
        F.rank().over(Window.orderBy("book_pnl")).cast("int").alias("rank"),
        "portfolios",
    )


def top_deal_contributors(base: DataFrame, worst: DataFrame, k: int = 10) -> DataFrame:
    """In each portfolio's worst scenario, the deals that lose the most."""
    target = worst.filter(F.col("rank") == 1).select(
        F.col("portfolio_id").alias("portFolioId"), F.col("scenario_id").alias("scenarioId"))
    per_deal = base.join(target, ["portFolioId", "scenarioId"], "left_semi").groupBy(
        F.col("portFolioId").alias("portfolio_id"), F.col("scenarioId").alias("scenario_id"),
        F.col("dealId").alias("deal_id"),
    ).agg(F.sum(F.col("pnl").cast("double")).alias("deal_pnl"))
    ranked = top_k(per_deal, ["portfolio_id"],
                   [F.col("deal_pnl").asc(), F.col("deal_id").asc()], k, spread_by="deal_id")
    return ranked.select("portfolio_id", "scenario_id", F.col("rank").cast("int").alias("rank"),
                         "deal_id", "deal_pnl")


def whatif_top_movers(joined: DataFrame, k: int = 10) -> DataFrame:
    """Per portfolio, the deals whose overrides move P&L the most."""
    overridden = joined.filter(F.col("whatIfPnl").isNotNull())
    per_deal = overridden.groupBy(
        F.col("portFolioId").alias("portfolio_id"), F.col("dealId").alias("deal_id"),
    ).agg(
        F.sum(F.col("whatIfPnl").cast("double") - F.col("pnl").cast("double")).alias("change"),
        F.count(F.lit(1)).alias("overrides"),
    ).filter((F.col("change") != 0) & ~F.isnan("change"))
    ranked = top_k(per_deal, ["portfolio_id"],
                   [F.abs("change").desc(), F.col("deal_id").asc()], k, spread_by="deal_id")
    return ranked.select("portfolio_id", F.col("rank").cast("int").alias("rank"), "deal_id",
                         "change", "overrides")


def daily_pnl_change(by_date: DataFrame) -> DataFrame:
    """Day-over-day change of each group's totals, dates ordered as text."""
    w = Window.partitionBy("portfolio_id", "scenario_id").orderBy("bus_date")
    prev_date = F.lag("bus_date").over(w)
    prev_pnl = F.lag("sum_pnl").over(w)
    return by_date.select(
        "portfolio_id", "scenario_id", "bus_date", "sum_pnl",
        prev_date.alias("prev_bus_date"), (F.col("sum_pnl") - prev_pnl).alias("change"))


def portfolio_correlation(totals: DataFrame, min_scenarios: int = 3) -> DataFrame:
    """Pearson correlation of each pair of portfolios across scenarios.

    The input is already one row per portfolio and scenario, so the
    equi-join on scenario produces exactly the pairs the result reports.
    """
    finite = totals.filter(~F.isnan("sum_pnl")).select("portfolio_id", "scenario_id", "sum_pnl")
    a = finite.select(F.col("portfolio_id").alias("portfolio_a"), "scenario_id",
                      F.col("sum_pnl").alias("x"))
    b = finite.select(F.col("portfolio_id").alias("portfolio_b"), "scenario_id",
                      F.col("sum_pnl").alias("y"))
    pairs = a.join(b, "scenario_id").filter(F.col("portfolio_a") < F.col("portfolio_b"))
    stats = pairs.groupBy("portfolio_a", "portfolio_b").agg(
        F.count(F.lit(1)).alias("scenarios"),
        F.corr("x", "y").alias("_r"),
        (F.min("x") == F.max("x")).alias("_flat_x"), (F.min("y") == F.max("y")).alias("_flat_y"),
    ).filter(F.col("scenarios") >= min_scenarios)
    corr = F.when(F.col("_flat_x") | F.col("_flat_y"), F.lit(None).cast("double")).otherwise(
        F.col("_r"))
    return stats.select("portfolio_a", "portfolio_b", "scenarios", corr.alias("correlation"))


# Expected results as SQL (DuckDB dialect) over a ``base_totals`` view holding
# ``portfolio_id, scenario_id, sum_pnl``.
WORST_SCENARIOS_SQL = """
SELECT portfolio_id, CAST(rank AS INTEGER) AS rank, scenario_id, sum_pnl FROM (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY sum_pnl, scenario_id) AS rank
  FROM base_totals) WHERE rank <= 5
"""

_TAIL = """
WITH finite AS (SELECT * FROM base_totals WHERE NOT isnan(sum_pnl)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY sum_pnl, scenario_id) AS i,
         count(*) OVER (PARTITION BY portfolio_id) AS n
  FROM finite),
tail AS (SELECT *, greatest(1, (5 * n + 99) // 100) AS k FROM numbered)
"""

PORTFOLIO_VAR_SQL = _TAIL + """
SELECT portfolio_id, n AS scenarios, -sum_pnl AS var_95 FROM tail WHERE i = k
"""

PORTFOLIO_EXPECTED_SHORTFALL_SQL = _TAIL + """
SELECT portfolio_id, any_value(n) AS scenarios, -avg(sum_pnl) AS es_95
FROM tail WHERE i <= k GROUP BY portfolio_id
"""

DAILY_PNL_CHANGE_SQL = """
SELECT portfolio_id, scenario_id, bus_date, sum_pnl,
       lag(bus_date) OVER w AS prev_bus_date, sum_pnl - lag(sum_pnl) OVER w AS change
FROM totals_by_business_date
WINDOW w AS (PARTITION BY portfolio_id, scenario_id ORDER BY bus_date)
"""

VAR_BY_BUSINESS_DATE_SQL = """
WITH finite AS (SELECT * FROM totals_by_business_date WHERE NOT isnan(sum_pnl)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id, bus_date
                               ORDER BY sum_pnl, scenario_id) AS i,
         count(*) OVER (PARTITION BY portfolio_id, bus_date) AS n
  FROM finite)
SELECT portfolio_id, bus_date, n AS scenarios, -sum_pnl AS var_95
FROM numbered WHERE i = greatest(1, (5 * n + 99) // 100)
"""

PORTFOLIO_CORRELATION_SQL = """
WITH finite AS (SELECT * FROM base_totals WHERE NOT isnan(sum_pnl))
SELECT a.portfolio_id AS portfolio_a, b.portfolio_id AS portfolio_b, count(*) AS scenarios,
       CASE WHEN var_pop(a.sum_pnl) = 0 OR var_pop(b.sum_pnl) = 0 THEN NULL
            ELSE corr(a.sum_pnl, b.sum_pnl) END AS correlation
FROM finite a JOIN finite b ON a.scenario_id = b.scenario_id AND a.portfolio_id < b.portfolio_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def over_view(name: str, view_sql: str, sql: str) -> str:
    """``sql`` with ``name`` defined as a common table expression."""
    body = sql.lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH {name} AS ({view_sql}),{body[4:]}"
    return f"WITH {name} AS ({view_sql})\n{body}"


def _from_facts(sql: str) -> str:
    from pnlscope.operators.scenarios import BASE_TOTALS_SQL
    return over_view("base_totals", BASE_TOTALS_SQL, sql)


# The same views straight from the ``pnl_facts`` table.
WORST_SCENARIOS_FACTS_SQL = _from_facts(WORST_SCENARIOS_SQL)
PORTFOLIO_VAR_FACTS_SQL = _from_facts(PORTFOLIO_VAR_SQL)
PORTFOLIO_EXPECTED_SHORTFALL_FACTS_SQL = _from_facts(PORTFOLIO_EXPECTED_SHORTFALL_SQL)
PORTFOLIO_CORRELATION_FACTS_SQL = _from_facts(PORTFOLIO_CORRELATION_SQL)


def _from_dated_totals(sql: str) -> str:
    from pnlscope.operators.scenarios import TOTALS_BY_BUSINESS_DATE_SQL
    return over_view("totals_by_business_date", TOTALS_BY_BUSINESS_DATE_SQL, sql)


VAR_BY_BUSINESS_DATE_FACTS_SQL = _from_dated_totals(VAR_BY_BUSINESS_DATE_SQL)


def pnl_explain(base: DataFrame) -> DataFrame:
    """Day-over-day change of each group's total, split by its cause.

    For every (portfolio, scenario) and each business date after its first
    (dates ordered as text), the change from the previous date's total is
    split into ``new_deals`` (deals valued today but not on the previous
    date), ``dropped_deals`` (minus the previous value of deals not valued
    today) and ``revaluation`` (today minus previous for deals on both).
    The three add up to ``change``.

    Deal amounts are aggregated per date; each row learns its group's
    previous and next dates from the small table of group dates; a window
    per (portfolio, scenario, deal), holding one row per date, tells whether
    the deal was valued on the group's previous date and whether it is on
    the next.  A dropped deal's contribution is emitted onto the next date in
    the same pass, and one aggregation per group and date adds them up.
    """
    group = ["portfolio_id", "scenario_id"]
    deals = base.groupBy(
        F.col("portFolioId").alias("portfolio_id"), F.col("scenarioId").alias("scenario_id"),
        F.col("dealId").alias("deal_id"), F.col("busDate").alias("bus_date"),
    ).agg(F.sum(F.col("pnl").cast("double")).alias("amount"))
    order = Window.partitionBy(*group).orderBy("bus_date")
    steps = deals.select(*group, "bus_date").distinct().select(
        *group, "bus_date", F.lag("bus_date").over(order).alias("prev_bus_date"),
        F.lead("bus_date").over(order).alias("next_bus_date"))
    per_deal = Window.partitionBy(*group, "deal_id").orderBy("bus_date")
    lined = deals.join(steps, group + ["bus_date"]).select(
        *group, "bus_date", "prev_bus_date", "next_bus_date", "amount",
        F.lag("bus_date").over(per_deal).alias("_deal_prev_date"),
        F.lag("amount").over(per_deal).alias("_deal_prev_amount"),
        F.lead("bus_date").over(per_deal).alias("_deal_next_date"))
    continuing = F.col("_deal_prev_date").eqNullSafe(F.col("prev_bus_date"))
    dropped_next = F.col("next_bus_date").isNotNull() & ~F.col("_deal_next_date").eqNullSafe(
        F.col("next_bus_date"))
    zero = F.lit(0.0)

    def part(day, new, dropped, reval):
        return F.struct(day.alias("bus_date"), new.alias("new_deals"),
                        dropped.alias("dropped_deals"), reval.alias("revaluation"))

    today = F.when(F.col("prev_bus_date").isNotNull(), part(
        F.col("bus_date"),
        F.when(continuing, zero).otherwise(F.col("amount")),
        zero,
        F.when(continuing, F.col("amount") - F.col("_deal_prev_amount")).otherwise(zero)))
    tomorrow = F.when(dropped_next, part(F.col("next_bus_date"), zero, -F.col("amount"), zero))
    parts = lined.select(*group, F.inline(F.array_compact(F.array(today, tomorrow))))
    per_date = parts.groupBy(*group, "bus_date").agg(
        *[F.sum(c).alias(c) for c in ("new_deals", "dropped_deals", "revaluation")])
    out = per_date.join(steps.select(*group, "bus_date", "prev_bus_date"), group + ["bus_date"])
    return out.select(*group, "bus_date", "prev_bus_date", "new_deals", "dropped_deals",
                      "revaluation").withColumn(
        "change", F.col("new_deals") + F.col("dropped_deals") + F.col("revaluation"))


def _from_base_slice(sql: str) -> str:
    from pnlscope.operators.scenarios import BASE_SLICE_SQL
    return over_view("base_slice", BASE_SLICE_SQL, sql)


SCENARIO_RANKING_SQL = _from_base_slice("""
SELECT scenario_id, book_pnl, CAST(rank() OVER (ORDER BY book_pnl) AS INTEGER) AS rank, portfolios
FROM (SELECT scenarioId AS scenario_id, sum(CAST(pnl AS DOUBLE)) AS book_pnl,
             count(DISTINCT portFolioId) AS portfolios
      FROM base_slice GROUP BY scenarioId)
""")

TOP_DEAL_CONTRIBUTORS_SQL = _from_base_slice("""
WITH totals AS (
  SELECT portFolioId AS portfolio_id, scenarioId AS scenario_id,
         sum(CAST(pnl AS DOUBLE)) AS sum_pnl
  FROM base_slice GROUP BY ALL),
worst AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY portfolio_id
                                              ORDER BY sum_pnl, scenario_id) AS r FROM totals)
  WHERE r = 1),
deals AS (
  SELECT b.portFolioId AS portfolio_id, b.scenarioId AS scenario_id, b.dealId AS deal_id,
         sum(CAST(b.pnl AS DOUBLE)) AS deal_pnl
  FROM base_slice b JOIN worst w ON b.portFolioId = w.portfolio_id AND b.scenarioId = w.scenario_id
  GROUP BY ALL)
SELECT portfolio_id, scenario_id, CAST(rank AS INTEGER) AS rank, deal_id, deal_pnl FROM (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY deal_pnl, deal_id) AS rank
  FROM deals) WHERE rank <= 10
""")


def _from_joined(sql: str) -> str:
    from pnlscope.operators.scenarios import WHATIF_JOIN_SQL
    return over_view("whatif_join", WHATIF_JOIN_SQL, sql)


WHATIF_TOP_MOVERS_SQL = _from_joined("""
WITH moves AS (
  SELECT portFolioId AS portfolio_id, dealId AS deal_id,
         sum(CAST(whatIfPnl AS DOUBLE) - CAST(pnl AS DOUBLE)) AS change, count(*) AS overrides
  FROM whatif_join WHERE whatIfPnl IS NOT NULL GROUP BY ALL)
SELECT portfolio_id, CAST(rank AS INTEGER) AS rank, deal_id, change, overrides FROM (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY abs(change) DESC, deal_id) AS rank
  FROM moves WHERE change <> 0 AND NOT isnan(change)) WHERE rank <= 10
""")



def _from_delta(sql: str) -> str:
    from pnlscope.operators.scenarios import WHATIF_DELTA_SQL
    return over_view("delta", WHATIF_DELTA_SQL, sql)


WHATIF_VAR_IMPACT_SQL = _from_delta("""
WITH sides AS (
  SELECT portfolio_id, scenario_id, base_pnl AS v, 'base' AS side FROM delta
  UNION ALL
  SELECT portfolio_id, scenario_id, whatif_pnl AS v, 'whatif' AS side FROM delta),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id, side ORDER BY v, scenario_id) AS i,
         count(*) OVER (PARTITION BY portfolio_id, side) AS n
  FROM sides WHERE NOT isnan(v)),
var AS (SELECT portfolio_id, side, -v AS var_95 FROM numbered
        WHERE i = greatest(1, (5 * n + 99) // 100))
SELECT coalesce(b.portfolio_id, w.portfolio_id) AS portfolio_id, b.var_95 AS base_var_95,
       w.var_95 AS whatif_var_95, w.var_95 - b.var_95 AS change
FROM (SELECT * FROM var WHERE side = 'base') b
FULL JOIN (SELECT * FROM var WHERE side = 'whatif') w ON b.portfolio_id = w.portfolio_id
""")

SCENARIO_PNL_VECTOR_FACTS_SQL = _from_facts("""
WITH lists AS (
  SELECT portfolio_id, count(*) FILTER (WHERE scenario_id >= 1) AS scenarios,
         list(scenario_id) FILTER (WHERE scenario_id >= 1) AS ks,
         list(sum_pnl) FILTER (WHERE scenario_id >= 1) AS vs
  FROM base_totals GROUP BY portfolio_id)
SELECT portfolio_id, scenarios,
       list_transform(range(1, (SELECT max(scenario_id) FROM base_totals) + 1),
                      lambda i: vs[list_position(ks, i)]) AS pnl_by_scenario
FROM lists
""")
