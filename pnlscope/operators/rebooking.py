"""Find deals that were booked again under another id, by what they earn in each scenario."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlscope.operators.dedup import DEDUP_FACTS_SQL
from pnlscope.operators.risk import over_view
from pnlscope.session import ship_package

DEAL = ["busDate", "dealId"]
FINGERPRINTS = 20  # two deals are compared if one of so many fingerprints is equal
DRAWS = 2  # scenarios in a fingerprint
STEP = 0.2  # amounts in a fingerprint are rounded to steps of about 20%


def valuations(amounts: DataFrame) -> DataFrame:
    """One row per date and deal with its total in each scenario, as a map ``pnl``.

    Totals that are not finite are left out.  A map has at most one entry per
    scenario, however many rows the deal has.
    """
    totals = amounts.groupBy(*DEAL, "scenarioId").agg(F.sum(F.col("pnl").cast("double")).alias("pnl"))
    return (totals.filter(F.abs("pnl") < float("inf")).groupBy(*DEAL)
            .agg(F.map_from_entries(F.collect_list(F.struct("scenarioId", "pnl"))).alias("pnl")))


def _mix(numbers: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers, so that near ones give unlike results."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        numbers = (numbers ^ (numbers >> np.uint64(33))) * np.uint64(factor)
    return numbers ^ (numbers >> np.uint64(33))


def _fingerprints(scenarios: pa.Array, amounts: pa.Array) -> pa.Array:
    """Some hashes of each valuation, none for one that is all zero.

    A fingerprint holds scenarios drawn with a chance in proportion to their
    squared amounts, and these amounts, rounded.  All deals use the same random
    number for a scenario, so deals with similar amounts mostly draw the same
    one.  Adding Gumbel noise to the logarithm of a weight and taking the
    largest sum is such a draw.
    """
    amount = amounts.flatten().to_numpy()
    used = amount != 0
    amount, scenario = amount[used], scenarios.flatten().to_numpy()[used].astype(np.uint64)
    number = np.bincount(np.repeat(np.arange(len(amounts)), amounts.value_lengths().to_numpy())[used],
                         minlength=len(amounts))
    filled = number[number > 0]
    first, size = np.cumsum(filled) - filled, np.log(np.abs(amount))
    owner = np.repeat(np.arange(len(filled)), filled)
    prints = np.zeros((len(filled), FINGERPRINTS), np.uint64)
    for draw in range(FINGERPRINTS * DRAWS if len(filled) else 0):
        chance = ((_mix((scenario << np.uint64(16)) + np.uint64(draw + 1)) >> np.uint64(12)) + 0.5) / 2.0 ** 52
        rank = 2 * size - np.log(-np.log(chance))
        hits = np.flatnonzero(rank == np.maximum.reduceat(rank, first)[owner])
        drawn = hits[np.unique(owner[hits], return_index=True)[1]]
        rounded = np.floor(size[drawn] / STEP + draw * 0.618034 % 1).astype(np.int64).astype(np.uint64)
        for part in (scenario[drawn], rounded, (amount[drawn] > 0).astype(np.uint64), np.uint64(draw)):
            prints[:, draw // DRAWS] = _mix(prints[:, draw // DRAWS] + part + np.uint64(1))
    offsets = np.concatenate([[0], np.cumsum((number > 0) * FINGERPRINTS)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, prints.ravel().view(np.int64))


def fingerprints(deals: DataFrame) -> DataFrame:
    """``busDate, dealId, fingerprint``: a row for each hash of a valuation."""
    ship_package(deals.sparkSession)
    hashes = F.arrow_udf(_fingerprints, "array<long>")
    return deals.select(*DEAL, F.explode(hashes(F.map_keys("pnl"), F.map_values("pnl"))).alias("fingerprint"))


def rebooked_deals(old: DataFrame, new: DataFrame, largest: float = 0.05, scenarios: int = 20) -> DataFrame:
    """Pairs of an old and a new deal whose amounts differ by at most ``largest`` on one date.

    ``old`` and ``new`` hold deduplicated amounts.  Two deals are compared over
    the scenarios that both have, at least ``scenarios``.  ``difference`` is the
    length of the difference of both valuations over the length of the longer one.

    Deals meet only if they share a fingerprint, so not all pairs of a date are
    compared.  The amount of a drawn scenario differs by as much as the whole
    valuations do, on average: a pair 2% apart that has all scenarios in common
    shares a given fingerprint in about three cases of four, and is missed by
    all with a chance far below one in a million.  Each scenario that one side
    lacks lowers this chance.  Every pair returned has its exact difference.
    """
    old, new = valuations(old), valuations(new)
    as_old = lambda deals: deals.withColumnRenamed("dealId", "old_deal_id")
    as_new = lambda deals: deals.withColumnRenamed("dealId", "new_deal_id")
    pairs = (as_old(fingerprints(old)).join(as_new(fingerprints(new)), ["busDate", "fingerprint"])
             .select("busDate", "old_deal_id", "new_deal_id").distinct())
    both = F.filter(F.map_values(F.map_zip_with("old_pnl", "new_pnl", lambda _, a, b: F.struct(a.alias("a"), b.alias("b")))),
                    lambda p: p["a"].isNotNull() & p["b"].isNotNull())
    length = lambda of: F.sqrt(F.aggregate("both", F.lit(0.0), lambda total, p: total + of(p) * of(p)))
    return (pairs.join(as_old(old).withColumnRenamed("pnl", "old_pnl"), ["busDate", "old_deal_id"])
            .join(as_new(new).withColumnRenamed("pnl", "new_pnl"), ["busDate", "new_deal_id"])
            .withColumn("both", both).filter(F.size("both") >= scenarios)
            .withColumn("longest", F.greatest(length(lambda p: p["a"]), length(lambda p: p["b"])))
            .filter("longest > 0")
            .select("busDate", "old_deal_id", "new_deal_id",
                    (length(lambda p: p["a"] - p["b"]) / F.col("longest")).alias("difference"))
            .filter(F.col("difference") <= largest))


# All pairs up to 0.05 as SQL (DuckDB dialect) over the views ``pnl_facts`` and
# ``pnl_parallel_run``: every old deal is compared with every new one of its date.
REBOOKED_DEALS_SQL = over_view("facts", DEDUP_FACTS_SQL, """
WITH firsts AS (
  SELECT *, row_number() OVER (
    PARTITION BY busDate, dealId, prodId, portFolioId, scenarioId ORDER BY eventTime, pnl) AS rn
  FROM pnl_parallel_run),
old AS (
  SELECT busDate, dealId, scenarioId, sum(CAST(pnl AS DOUBLE)) AS pnl FROM facts
  WHERE baseOrWhatIf = 'BASE' GROUP BY ALL HAVING isfinite(sum(CAST(pnl AS DOUBLE)))),
new AS (
  SELECT busDate, dealId, scenarioId, sum(CAST(pnl AS DOUBLE)) AS pnl FROM firsts
  WHERE rn = 1 GROUP BY ALL HAVING isfinite(sum(CAST(pnl AS DOUBLE)))),
pairs AS (
  SELECT busDate, old.dealId AS old_deal_id, new.dealId AS new_deal_id, sqrt(sum((old.pnl - new.pnl) ** 2)) AS apart,
         greatest(sqrt(sum(old.pnl ** 2)), sqrt(sum(new.pnl ** 2))) AS longest
  FROM old JOIN new USING (busDate, scenarioId) GROUP BY ALL HAVING count(*) >= 20)
SELECT busDate, old_deal_id, new_deal_id, apart / longest AS difference
FROM pairs WHERE longest > 0 AND apart / longest <= 0.05
""")
