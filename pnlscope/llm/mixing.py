"""Mix sources to target weights by Poisson replication.

Every document is repeated a random number of times whose mean is its source's
target share divided by the source's present share.  The number is found by
inverting the Poisson distribution at a point that a hash of the document's id
and a seed picks, so a rerun repeats the same documents.  A large mean is dealt
over several draws, whose sum has the same distribution.  The copies are then
shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlscope.llm.staging import stage

BROADCAST_SOURCES = 10_000
LARGEST_MEAN = 32  # of one draw; its distribution has about 120 steps


def unit_hash(*columns: Column) -> Column:
    """A number in (0, 1) from a hash of the columns."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 0.5) / float(1 << 53)


def poisson_steps(mean: Column) -> Column:
    """The cumulated Poisson distribution from 0 up to where nothing is left in double precision."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    zero = F.struct(-mean, F.array(F.exp(-mean)))
    grow = lambda state, k: F.struct(
        (state["col1"] + F.log(mean) - F.log(k.cast("double"))).alias("col1"),
        F.concat(state["col2"], F.array(F.element_at(state["col2"], -1) + F.exp(
            state["col1"] + F.log(mean) - F.log(k.cast("double"))))).alias("col2"))
    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), zero, grow, lambda s: s["col2"]))


def source_rates(documents: DataFrame, weights: dict[str, float] | None, power: float) -> DataFrame:
    """Mean number of copies of each source's documents, as ``mixed_source, steps``.

    Without ``weights`` a source weighs its number of documents to ``power``.
    A null source is a source of its own; one that ``weights`` leaves out gets
    no copies.
    """
    counts = documents.groupBy(F.col("source").alias("mixed_source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighed = counts.withColumn("weight", F.pow(F.col("n").cast("double"), F.lit(power)))
    else:
        pairs = [x for name, weight in weights.items() for x in (F.lit(name), F.lit(float(weight)))]
        table = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")
        weighed = counts.withColumn("weight", F.coalesce(table[F.col("mixed_source")], F.lit(0.0)))
    total = weighed.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    mean = F.try_divide(F.col("all_n") * F.col("weight"), F.col("all_weight") * F.col("n"))
    return weighed.join(F.broadcast(total)).select("mixed_source", mean.alias("mean"))


def mix_sources(spark: SparkSession, documents: DataFrame, weights: dict[str, float] | None = None,
                power: float = 0.5, seed: int = 1) -> DataFrame:
    """Documents in random order, repeated so that each source has its target share.

    Takes any columns with ``doc_id`` and ``source`` and returns the same
    columns.  ``weights`` maps sources to target weights; without it a source
    weighs its number of documents to ``power`` (1 keeps the present mix, 0
    gives all the same share); if no source has a weight, no rows are left.
    The expected number of rows stays that of the input.  Rows that repeat a ``doc_id`` are repeated alike, and one with a
    null ``doc_id`` like any other.  An empty table stays empty.
    """
    rates = stage(spark, source_rates(documents, weights, power), "rates")
    draws = F.greatest(F.ceil(F.col("mean") / LARGEST_MEAN), F.lit(1))
    rates = rates.select("mixed_source", draws.alias("mixed_draws"),
                         poisson_steps(F.col("mean") / draws).alias("mixed_steps"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    point = unit_hash(F.col("doc_id"), F.col("mixed_draw"), F.lit(seed))
    copies = F.size(F.filter("mixed_steps", lambda step: step < point))
    spot = F.xxhash64("doc_id", "mixed_draw", "mixed_copy", F.lit(seed + 1))
    # The input travels as one column, so that none of its names can clash.
    whole = F.struct(*(documents[c] for c in documents.columns)).alias("input")
    documents_in = documents.select("doc_id", "source", whole)
    return (documents_in.join(rates, documents_in["source"].eqNullSafe(rates["mixed_source"]))
            .withColumn("mixed_draw", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mixed_draws"))))
            .withColumn("mixed_copies", copies).filter("mixed_copies > 0")
            .withColumn("mixed_copy", F.explode(F.sequence(F.lit(1), F.col("mixed_copies"))))
            .withColumn("mixed_spot", spot)
            .repartition("mixed_spot").sortWithinPartitions("mixed_spot")
            .select(*(F.col("input").getField(c).alias(c) for c in documents.columns)))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that a source weighs the square root of its size."""
    return mix_sources(spark, spark.read.parquet(f"{folder}/documents.parquet"))
