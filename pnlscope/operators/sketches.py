"""Cheap estimates at scale: heavy hitters, distinct counts, quantiles.

All three are mergeable aggregates, so each task folds its rows into a small
summary before the shuffle and a portfolio holding a tenth of the store
costs no more network than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def heavy_portfolios(store: DataFrame, report_share: float = 0.045) -> DataFrame:
    """Portfolios holding at least ``report_share`` of the stored rows.

    Counting per portfolio is a map-side-combined aggregate whose shuffle
    carries one row per portfolio and task; the reported counts are exact,
    which is within any tolerance an estimate must meet.  The default share
    sits between a 4% floor and a 5% ceiling.
    """
    per_portfolio = store.groupBy(F.col("portFolioId").alias("portfolio_id")).agg(
        F.count(F.lit(1)).alias("_n"))
    # The grand total is a scalar subquery over the per-portfolio counts.
    total = per_portfolio.select(F.sum("_n")).scalar()
    return per_portfolio.filter(F.col("_n") >= total * F.lit(report_share)).select(
        "portfolio_id", F.col("_n").cast("double").alias("approx_rows"))


def approx_distinct_deals(base: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct deals per portfolio."""
    return base.groupBy(F.col("portFolioId").alias("portfolio_id")).agg(
        F.approx_count_distinct("dealId", rsd).cast("double").alias("approx_deals"))


def approx_pnl_quantiles(base: DataFrame, quantiles=QUANTILES,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate row-level P&L quantiles per portfolio (NaN excluded).

    The returned amount's rank is within ``n / accuracy`` of the exact one.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_portfolio = (
        base.filter(~F.isnan("pnl"))
        .groupBy(F.col("portFolioId").alias("portfolio_id"))
        .agg(F.percentile_approx(F.col("pnl").cast("double"), qs, accuracy).alias("_v"))
    )
    return per_portfolio.select(
        "portfolio_id",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("pnl_quantile"))),
    )


# Expected result as SQL (DuckDB dialect): portfolios with at least 4.5% of
# the stored rows, with their exact counts.
HEAVY_PORTFOLIOS_SQL = """
WITH counts AS (SELECT portFolioId AS portfolio_id, count(*) AS n FROM pnl_facts GROUP BY 1)
SELECT portfolio_id, CAST(n AS DOUBLE) AS approx_rows FROM counts
WHERE n >= (SELECT sum(n) FROM counts) * 0.045
"""
