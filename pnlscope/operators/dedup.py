"""First-wins deduplication.

Two notions of "first" are used:

* In the fact store, the earliest ``eventTime`` wins, ties going to the
  smaller amount (NaN above every number) and then the smaller ``uid``.
* On the topic, arrival order is the offset within a partition.  Across
  partitions the candidates (each partition's first record of an identity)
  are ordered by timestamp, then partition, then offset.

Both are grouped aggregations of ``min(struct(...))``: the partial aggregate
runs before the shuffle, so an identity that was resent a million times
crosses the network as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlscope.schema import FACT_COLUMNS, IDENTITY


def first_versions(facts: DataFrame, keep: tuple[str, ...] = ("pnl", "uid", "eventTime")) -> DataFrame:
    """One row per identity: the earliest stored version's ``keep`` columns.

    The winner is the smallest ``(eventTime, pnl, ...)``.  Asking only for
    the columns a report needs lets the scan skip the others (``uid`` is the
    widest column of the store); rows tied on time and amount give the same
    amount whichever is kept.
    """
    order = ["eventTime", "pnl"] + [c for c in keep if c not in ("eventTime", "pnl")]
    winner = F.min(F.struct(*order)).alias("_w")
    return facts.groupBy(*IDENTITY).agg(winner).select(
        *IDENTITY, *[F.col(f"_w.{c}").alias(c) for c in keep])


def dedup_facts(facts: DataFrame) -> DataFrame:
    """One row per identity: the earliest stored version, columns unchanged."""
    return first_versions(facts).select(*FACT_COLUMNS)


def first_arrivals(records: DataFrame, with_last: bool = False) -> DataFrame:
    """First arrival of every identity among parsed topic records.

    ``records`` holds the fact columns plus ``partition`` and ``offset``
    (``eventTime`` is the record timestamp).  The result has the fact
    columns, ``copies`` (all records of the identity) and, with
    ``with_last``, ``last_pnl`` of the latest arrival under the same order.
    """
    payload = ["pnl", "uid", "eventTime"]
    per_partition = records.groupBy(*IDENTITY, "partition").agg(
        F.min(F.struct("offset", *payload)).alias("_first"),
        *([F.max(F.struct("offset", *payload)).alias("_last"),
           F.min("pnl").alias("_lo"), F.max("pnl").alias("_hi")] if with_last else []),
        F.count(F.lit(1)).alias("_n"),
    )
    first = F.min(F.struct(
        F.col("_first.eventTime").alias("t"), F.col("partition").alias("p"),
        F.col("_first.offset").alias("o"), F.col("_first.pnl").alias("pnl"),
        F.col("_first.uid").alias("uid"),
    )).alias("_f")
    aggs = [first, F.sum("_n").alias("copies")]
    if with_last:
        aggs.append(F.max(F.struct(
            F.col("_last.eventTime").alias("t"), F.col("partition").alias("p"),
            F.col("_last.offset").alias("o"), F.col("_last.pnl").alias("pnl"),
        )).alias("_l"))
        aggs += [F.min("_lo").alias("min_pnl"), F.max("_hi").alias("max_pnl")]
    out = per_partition.groupBy(*IDENTITY).agg(*aggs)
    cols = [
        *IDENTITY[:5],
        F.col("_f.pnl").alias("pnl"),
        "baseOrWhatIf",
        F.col("_f.uid").alias("uid"),
        F.col("_f.t").alias("eventTime"),
        "copies",
    ]
    if with_last:
        cols += [F.col("_l.pnl").alias("last_pnl"), "min_pnl", "max_pnl"]
    return out.select(*cols)


def _arrival_key(ts: str) -> F.Column:
    """Timestamp then partition packed into one exact, fixed-width number.

    Candidates of one identity come from different partitions, so the pair
    orders them completely; a decimal keeps the aggregation hash-based.
    """
    return (F.unix_micros(F.col(ts)).cast("decimal(38,0)") * F.lit(2 ** 31)
            + F.col("partition")).cast("decimal(38,0)")


def conflicting_resends(records: DataFrame) -> DataFrame:
    """Identities sent with at least two distinct amounts (NaN equals NaN).

    Spark orders NaN above every number and treats NaN as equal to NaN, so
    two distinct amounts exist exactly when the smallest and largest differ.
    ``kept_pnl`` is the first arrival's amount, the one the store keeps, and
    ``last_pnl`` the last arrival's.  Both stages aggregate fixed-width
    values only (``min_by``/``max_by`` over offsets, then over the packed
    arrival key), so they run as hash aggregations with map-side combining.
    """
    per_partition = records.groupBy(*IDENTITY, "partition").agg(
        F.min_by("pnl", "offset").alias("_first_pnl"),
        F.min_by("eventTime", "offset").alias("_first_time"),
        F.max_by("pnl", "offset").alias("_last_pnl"),
        F.max_by("eventTime", "offset").alias("_last_time"),
        F.count(F.lit(1)).alias("_n"),
        F.min("pnl").alias("_lo"), F.max("pnl").alias("_hi"))
    per_identity = per_partition.groupBy(*IDENTITY).agg(
        F.sum("_n").alias("versions"),
        F.min_by("_first_pnl", _arrival_key("_first_time")).alias("kept_pnl"),
        F.max_by("_last_pnl", _arrival_key("_last_time")).alias("last_pnl"),
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    return per_identity.filter(F.col("_lo") != F.col("_hi")).select(
        *IDENTITY, "versions", "kept_pnl", "last_pnl")


# Expected results as SQL (DuckDB dialect) over a ``pnl_facts`` view: the earliest
# stored version of every identity.
DEDUP_FACTS_SQL = """
SELECT busDate, dealId, prodId, portFolioId, scenarioId, pnl, baseOrWhatIf, uid, eventTime
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY busDate, dealId, prodId, portFolioId, scenarioId, baseOrWhatIf
    ORDER BY eventTime, pnl, uid) AS rn
  FROM pnl_facts)
WHERE rn = 1
"""
