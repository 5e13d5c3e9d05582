"""Turn raw documents into token ids for language-model training.

``run(spark, folder)`` reads ``<folder>/documents.parquet`` and applies the
stages in order.  Each stage takes the documents that its predecessor kept,
with the same columns, and is written to the shared checkpoint folder before
the next one starts; the last returns the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlscope.llm import byte_pairs, language, line_runs, mixing, near_duplicates
from pnlscope.llm.staging import stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in a language that no label names; if no text is labelled, keep all.

    Repeated rows are judged alike, and an empty table stays empty.
    """
    model = language.fit_languages(spark, docs)
    if not model.languages:
        return docs
    found = stage(spark, language.identify_languages(spark, docs, model).select("input", "lang_pred", "gain"), "languages")
    return found.filter((F.col("lang_pred") != language.UNKNOWN) & ~language.is_foreign(found)).select("input.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines that stand earlier too, and documents of which nothing else is left.

    Repeated rows lose nothing to each other, and an empty table stays empty.
    """
    done = line_runs.remove_repeated_runs(spark, docs)
    emptied = (F.col("n_removed") > 0) & (F.trim("text") == "")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return done.filter(~F.coalesce(emptied, F.lit(False))).select(
        *(changed.get(c, F.col("input").getField(c)).alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles.

    Different texts with one ``doc_id`` are different documents, and of equal
    rows one stays.  Rows without a ``doc_id`` all stay, and an empty table
    stays empty.
    """
    docs_in = _with_own_ids(spark, docs)
    groups = near_duplicates.near_duplicate_groups(spark, docs_in, size=5, percent=80).filter("doc_id IS NOT NULL")
    rows = groups.groupBy("doc_id", "text_hash").agg(
        F.max(F.col("component_id") != F.col("doc_id")).alias("is_copy"), F.count("*").alias("n"))
    # Few rows; stored, so that their size is known before the texts are joined with them.
    gone = stage(spark, rows.filter("is_copy OR n > 1").select("doc_id", "is_copy"), "copies")
    kept, repeated = docs_in.join(gone, "doc_id", "left_anti"), gone.filter("NOT is_copy")
    if not repeated.isEmpty():
        kept = kept.unionByName(docs_in.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.select("input.*")


def _with_own_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, text, input``, where texts that share a ``doc_id`` get ids of their own, beyond the usual ones."""
    doc_id, text_hash = F.col("doc_id").cast("long"), F.xxhash64("text")
    shared = stage(spark, docs.groupBy(doc_id.alias("shared_id")).agg(
        F.min(text_hash).alias("a"), F.max(text_hash).alias("b")).filter("a != b").select("shared_id"), "shared-ids")
    found = docs.select(doc_id.alias("doc_id"), "text", F.struct(*docs.columns).alias("input"))
    if shared.isEmpty():
        return found
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    return found.join(shared, F.col("doc_id") == F.col("shared_id"), "left").select(
        F.when(F.col("shared_id").isNull(), F.col("doc_id")).otherwise(own).alias("doc_id"), "text", "input")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that a source weighs the square root of its size, in random order.

    Rows with one ``doc_id`` are repeated alike, and an empty table stays empty.
    """
    return mixing.mix_sources(spark, docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, repeated rows included; an empty table gives no rows."""
    return byte_pairs.encode(spark, docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES[:-1]:
        docs = stage(spark, apply(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
