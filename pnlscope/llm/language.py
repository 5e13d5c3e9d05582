"""Language mixtures of documents, inferred from character n-grams.

Training counts hashed three-byte grams of all labelled texts per language.
For a document, every word gets a likelihood under each language from its
grams, and expectation-maximisation finds the proportions in which the
languages mix.  The set of languages is chosen by penalised likelihood: from
the full mixture, the least used language is dropped for as long as the fit
loses less than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from pnlscope.llm.words import LOWER, slices, split_words
from pnlscope.session import ship_package

GRAMS = 1 << 15  # hashed n-grams per language; bounds the model's size
UNKNOWN = "und"
STEPS = 6  # EM steps for each set of languages
SLICE = 1 << 20


@dataclass
class LanguageModel:
    """Log-likelihood of each hashed gram (rows) in each language (columns)."""

    languages: list[str]
    log_likelihood: np.ndarray


def _grams(words) -> np.ndarray:
    """The hashed gram that ends at each byte of the words, end to end; words start with a space."""
    length = words.end - words.start
    begin = np.cumsum(length + 1) - (length + 1)
    data = np.full(int((length + 1).sum()), 0x20, np.uint32)
    letters = np.ones(len(data), bool)
    letters[begin] = False
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    data[letters] = words.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    gram = data.copy()
    gram[1:] += data[:-1] << 8
    gram[2:] += data[:-2] << 16
    return (gram * np.uint32(2654435761)) >> np.uint32(32 - 15)


def _count(languages: list[str]):
    """Grams of each language in one task, so that a language costs one row per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), GRAMS), np.int64)
        for batch in batches:
            for piece in slices(batch, limit=SLICE):
                words = split_words(piece.column("text"), LOWER)
                owner = np.repeat(words.text_of_word(), words.end - words.start + 1)
                label = pa.compute.index_in(piece.column("lang"), pa.array(languages)).to_numpy()
                cell = label[owner].astype(np.int64) * GRAMS + _grams(words)
                total += np.bincount(cell, minlength=total.size).reshape(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(languages, pa.string()), pa.array(list(total), pa.list_(pa.int64()))],
            ["lang", "counts"])
    return run


def fit_languages(spark: SparkSession, documents: DataFrame) -> LanguageModel:
    """Learn from all rows of ``documents`` (``text, lang``) that have both.

    The driver receives one row of ``GRAMS`` counts per language.
    """
    ship_package(spark)
    labelled = documents.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    languages = sorted(row["lang"] for row in labelled.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((GRAMS, 0), np.float32))
    rows = (labelled.mapInArrow(_count(languages), "lang string, counts array<long>")
            .select("lang", F.posexplode("counts").alias("gram", "n"))
            .filter("n > 0").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((GRAMS, len(languages)))
    column = pa.compute.index_in(rows.column("lang").combine_chunks(), pa.array(languages)).to_numpy()
    counts[rows.column("gram").to_numpy(), column] = rows.column("n").to_numpy()
    smooth = counts + 0.5
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=0)).astype(np.float32))


def mixtures(model: LanguageModel, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language proportions of each text, and how much better than chance they explain a gram."""
    words = split_words(text, LOWER)
    n, k = len(text), len(model.languages)
    shares, gain = np.zeros((n, k), np.float32), np.zeros(n)
    if not len(words.code) or not k:
        return shares, gain
    length = words.end - words.start + 1
    begin = np.cumsum(length) - length
    fit = np.add.reduceat(model.log_likelihood[_grams(words)], begin, axis=0)
    best = fit.max(axis=1, keepdims=True)
    likelihood = np.exp(fit - best)
    rows = np.flatnonzero(words.count)
    begin, count = words.first[rows], words.count[rows].astype(np.float32)

    def settle(owner, begin, count, likelihood, share):
        """EM on the proportions; also the log-likelihood above the best single fit of each word."""
        for _ in range(STEPS):
            part = likelihood * share[owner]
            part /= np.maximum(part.sum(axis=1, keepdims=True), 1e-30)
            share = np.add.reduceat(part, begin, axis=0) / count[:, None]
        total = np.log(np.maximum((likelihood * share[owner]).sum(axis=1), 1e-30))
        return share, np.add.reduceat(total, begin)

    owner = np.repeat(np.arange(len(rows)), words.count[rows])
    share, score = settle(owner, begin, count, likelihood, np.full((len(rows), k), 1 / k, np.float32))
    active = np.arange(len(rows))
    while len(active):
        active = active[(share[active] > 0).sum(axis=1) > 1]
        if not len(active):
            break
        trial = np.where(share[active] > 0, share[active], np.inf)
        fewer = share[active].copy()
        fewer[np.arange(len(active)), trial.argmin(axis=1)] = 0
        fewer /= np.maximum(fewer.sum(axis=1, keepdims=True), 1e-30)
        own = np.zeros(len(rows), bool)
        own[active] = True
        size = count[active].astype(np.int64)
        fewer, less = settle(np.repeat(np.arange(len(active)), size), np.cumsum(size) - size,
                             count[active], likelihood[own[owner]], fewer)
        better = score[active] - less < 0.5 * np.log(count[active] + 1) + 1
        active = active[better]
        share[active], score[active] = fewer[better], less[better]
    shares[rows] = share
    explained = np.add.reduceat(best[:, 0], begin) + score
    grams = np.add.reduceat(length, begin)
    gain[rows] = explained / grams + np.log(GRAMS)
    return shares, gain


def _predict(model: LanguageModel):
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("input").field("text")
            for piece in slices(batch.append_column("text", texts), limit=SLICE):
                shares, gain = mixtures(model, piece.column("text"))
                lettered = piece.column("lettered").to_numpy(zero_copy_only=False)
                known = lettered & (shares.sum(axis=1) > 0)
                top = np.where(known, shares.argmax(axis=1) if shares.shape[1] else 0, len(names) - 1)
                score = np.where(known, shares.max(axis=1, initial=0), 0)
                used = [[(names[j], float(row[j])) for j in np.flatnonzero(row)] if ok else []
                        for row, ok in zip(shares, known)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("input"), pa.array(names[top], pa.string()),
                     pa.array(np.clip(score, 0, 1), pa.float64()), pa.array(np.where(known, gain, 0.0)),
                     pa.array(used, pa.map_(pa.string(), pa.float64()))],
                    ["input", "lang_pred", "score", "gain", "languages"])
    return run


def identify_languages(spark: SparkSession, documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The languages of every text.

    Takes ``doc_id`` and ``text`` and returns one row per input row:
    ``input`` (a struct of all its columns, so that no name can clash),
    ``lang_pred`` (the language with the largest share, the first by name if
    shares tie), ``score`` (that share), ``gain`` (by how many nats a gram of
    the text is likelier than at random) and ``languages`` (the share of each
    language of the chosen set).  A text that is null or has no letter gives
    ``und`` with score 0, and so does every text if the model knows no
    language.
    """
    ship_package(spark)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("input"), lettered)
    schema = StructType(rows.schema.fields[:1] + [
        StructField("lang_pred", StringType()), StructField("score", DoubleType()),
        StructField("gain", DoubleType()), StructField("languages", MapType(StringType(), DoubleType()))])
    return rows.mapInArrow(_predict(model), schema)


def is_foreign(found: DataFrame) -> Column:
    """Whether a text of ``found`` is in none of the languages that the model knows.

    ``found`` comes from ``identify_languages``, with ``lang`` in its ``input``,
    and is read twice.  A foreign text is less likely than random grams, and its
    fit lies half as far again below the median as that of 99 % of the texts
    whose label was recognised.  The distance grows with the root of the length,
    as short texts vary more; so a few foreign words count as known, and so may
    a language that is closely related to a known one.
    """
    right = found.filter(F.col("input.lang") == F.col("lang_pred"))
    median = right.agg(F.percentile_approx("gain", 0.5, 1000)).first()[0]
    below = (F.lit(median).cast("double") - F.col("gain")) * F.sqrt(F.octet_length("input.text"))
    usual = right.agg(F.percentile_approx(below, 0.99, 1000)).first()[0]
    return F.coalesce((F.col("gain") < 0) & (below > 1.5 * F.lit(usual).cast("double")), F.lit(False))


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the four fifths that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_languages(spark, documents.filter(~is_held_out(F.col("doc_id"))))
    return identify_languages(spark, documents.select("doc_id", "text"), model).select(
        "input.doc_id", is_held_out(F.col("input.doc_id")).alias("held_out"), "lang_pred", "score", "languages")
