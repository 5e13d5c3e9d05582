"""Delete later copies of repeated runs of lines.

A document is a sequence of line ids.  Its suffixes are ranked by prefix
doubling: the rank of a suffix by its first two lines follows from the ranks
of two lines, that by four lines from two ranks by two, and so on.  Suffixes
with equal ranks at the depth of the shortest run that counts lie next to each
other in the suffix array and form one interval with a common prefix of at
least that length.  The earliest suffix of an interval is kept; the run at each
later one is deleted.  Deleted runs that overlap add up to the maximal repeated
runs, so deeper ranks could not change the outcome and are not computed.
A line of ``LONG_LINE`` words or more counts as a run by itself; shorter ones,
such as greetings and headings, go only as parts of a longer run.

A rank is a 128-bit code instead of a place in the sorted order: sorting by it
brings equal prefixes together just as well, and it needs no global sort.  So
doubling happens inside each document, and only one code per line is shuffled,
or two where long and short lines meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlscope.llm.staging import stage

SHORTEST_RUN = 2
LONG_LINE = 8  # words

# Scripts without spaces between words; three of their characters count as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_LONG = rf"^\s*+(?:(?:[{_UNSPACED}]{{1,3}}+|[^\s{_UNSPACED}]++)\s*+){{{LONG_LINE}}}"


def _pair(left: Column, right: Column) -> Column:
    return F.struct(F.xxhash64(left, right).alias("a"), F.xxhash64(F.lit(1), right, left).alias("b"))


def suffix_ranks(lines: Column, depth: int) -> Column:
    """The runs of ``depth`` lines of an array and its long lines, each with its ``rank``.

    Blank lines have no id and are skipped; ``at`` is the place in the whole
    array, and ``upto`` that of the run's last line.  A run of long lines only
    is left out, as its lines stand for themselves.
    """
    coded = F.filter(F.transform(lines, lambda line, i: F.struct(
        i.alias("at"), i.alias("upto"), line.rlike(_LONG).alias("long"),
        F.when(F.btrim(line, F.lit(" \t\r\f\x0b")) != "", F.struct(
            F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))).alias("rank"))),
        lambda x: x["rank"].isNotNull())
    if depth == 1:
        return coded
    alone = F.filter(coded, lambda x: x["long"])
    reached = 1
    while reached < depth:
        # The last step overlaps what is ranked already and ends at exactly the wanted depth.
        step = min(reached, depth - reached)
        following = F.slice(coded, step + 1, F.greatest(F.size(coded) - step, F.lit(0)))
        coded = F.filter(F.zip_with(coded, following, lambda x, y: F.struct(
            x["at"].alias("at"), y["upto"].alias("upto"), (x["long"] & y["long"]).alias("long"),
            F.when(y.isNotNull(), _pair(x["rank"], y["rank"])).alias("rank"))),
            lambda x: x["rank"].isNotNull())
        reached += step
    return F.concat(alone, F.filter(coded, lambda x: ~x["long"]))


def remove_repeated_runs(spark: SparkSession, documents: DataFrame,
                         shortest: int = SHORTEST_RUN) -> DataFrame:
    """Each document without the later copies of line runs.

    Takes ``doc_id`` and ``text`` and returns one row per input row: ``input``
    (a struct of all its columns, so that no name can clash), the new
    ``text``, ``n_lines`` and ``n_removed``.  A run of at least ``shortest`` lines
    (not counting blank ones), or a single line of ``LONG_LINE`` words or more, is
    deleted where it also starts earlier, in a document with a smaller
    ``doc_id`` or further up in the same one; runs are judged on the input.
    Blank lines stay.  A null text stays null and has no lines.  Rows that repeat a ``doc_id`` and text are one document
    and lose nothing to each other; rows with a null ``doc_id`` come first.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    whole = F.struct(*(documents[c] for c in documents.columns if c != "text")).alias("rest")
    docs = documents.select(order.alias("id"), F.xxhash64("text").alias("key"), "text", whole)
    lines = F.split("text", "\n", -1)
    suffixes = stage(spark, docs.select(
        "id", "key", F.explode(suffix_ranks(lines, shortest)).alias("s")
    ).select("id", "key", "s.at", "s.upto", "s.rank.a", "s.rank.b"), "suffixes")
    place = F.struct("id", "key", "at")
    # Staged, so that adaptive execution can split the join where one line is very common.
    intervals = stage(spark, suffixes.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                      .filter("first != last").select("a", "b", "first"), "intervals")
    gone = (suffixes.join(intervals.hint("merge"), ["a", "b"]).filter(place != F.col("first"))
            .groupBy("id", "key").agg(F.collect_list(F.struct("at", "upto")).alias("runs"))
            .select("id", "key", F.array_distinct(F.flatten(F.transform(
                "runs", lambda r: F.sequence(r["at"], r["upto"])))).alias("gone")))
    found = docs.join(gone, ["id", "key"], "left").select(
        "rest", "text", "gone", F.when(F.col("gone").isNotNull(), lines).alias("lines"),
        F.coalesce(F.length("text") - F.length(F.translate("text", "\n", "")) + 1, F.lit(0)).alias("n_lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    whole = F.struct(*((F.col("text") if c == "text" else F.col("rest").getField(c)).alias(c)
                       for c in documents.columns))
    return found.select(
        whole.alias("input"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")).alias("text"),
        F.col("n_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without long lines and runs of lines that an earlier place already holds."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_runs(spark, documents).select("input.doc_id", "text", "n_lines", "n_removed")
