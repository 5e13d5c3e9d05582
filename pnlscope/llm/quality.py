"""Grade documents by ordinal regression on rated examples.

One weight per hashed word, shared by all grades, gives a text its position on
a scale; ordered thresholds cut the scale into grades (cumulative link).  The
model yields the expected grade and, for every grade, the probability of
reaching it, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlscope.llm.language import is_held_out
from pnlscope.llm.words import LETTERS, slices, split_words, text_bytes
from pnlscope.session import ship_package

RATED = 10_000  # most rated documents that the model is fitted on
BITS = 18  # hashed words: 2**BITS weights
BINS = 12
_STYLES = 5


@dataclass
class OrdinalModel:
    """Chance of a grade above ``grades[k]``: logistic(position - thresholds[k])."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, position: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - position[:, None], -50, 50)))


def features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text end to end, and where each text's begin.

    Besides its words a text has one feature for each trait of style: its
    shares of capitals, digits, marks and line ends, and of distinct words.
    """
    words = split_words(text, LETTERS)
    row = words.text_of_word()
    word = (words.code >> np.uint64(64 - BITS)).astype(np.int64)
    cell = np.unique(row * (1 << BITS) + word)
    row, word = cell >> BITS, cell & ((1 << BITS) - 1)
    data, offsets = text_bytes(text)
    size = np.maximum(np.diff(offsets), 1)
    styles = []
    for kind in ((data >= 65) & (data <= 90), (data >= 48) & (data <= 57),
                 (data > 32) & (data < 127) & (LETTERS[data] == 32), data == 10):
        total = np.concatenate([[0], np.cumsum(kind)])
        styles.append((total[offsets[1:]] - total[offsets[:-1]]) / size)
    styles.append(np.bincount(row, minlength=len(text)) / np.maximum(words.count, 1))
    bins = np.stack([np.minimum((np.sqrt(s) * BINS).astype(np.int64), BINS - 1) for s in styles], 1)
    style = (1 << BITS) + np.arange(_STYLES) * BINS + bins
    owner = np.concatenate([row, np.repeat(np.arange(len(text)), _STYLES)])
    value = np.concatenate([word, style.ravel()])
    order = np.argsort(owner, kind="stable")
    return value[order], np.searchsorted(owner[order], np.arange(len(text) + 1))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch):
            value, first = features(piece.column("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("grade"), pa.ListArray.from_arrays(
                    first.astype(np.int32), value.astype(np.int32))], ["grade", "features"])


def fit_grades(spark: SparkSession, documents: DataFrame, ratings: DataFrame,
               limit: int = RATED) -> OrdinalModel:
    """Learn from ``documents`` (``doc_id, text``) and their ``ratings`` (``doc_id, grade``).

    Rows with a null are left out.  At most ``limit`` ratings are used, chosen
    by a hash of the id; only their hashed features reach the driver.
    """
    ship_package(spark)
    rated = (ratings.select("doc_id", F.col("grade").cast("int").alias("grade"))
             .dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(limit))
    rows = (documents.select("doc_id", "text").dropna().join(F.broadcast(rated), "doc_id")
            .select("grade", "text").mapInArrow(_examples, "grade int, features array<int>").toArrow())
    lists = rows.column("features").combine_chunks()
    return fit_ordinal(rows.column("grade").to_numpy(), lists.flatten().to_numpy(),
                       lists.offsets.to_numpy())


def fit_ordinal(grade: np.ndarray, feature: np.ndarray, first: np.ndarray, steps: int = 300,
                rate: float = 0.05, sparse: float = 2e-4, rare: int = 4) -> OrdinalModel:
    """Maximum likelihood by Adam, with an absolute penalty that leaves few words a weight.

    Features in fewer than ``rare`` examples keep none.
    """
    total = (1 << BITS) + _STYLES * BINS
    grades = np.unique(grade)
    if len(grades) < 2:
        return OrdinalModel(grades if len(grades) else np.zeros(1, np.int64), np.zeros(total), np.zeros(0))
    used = np.bincount(feature, minlength=total) >= rare
    owner = np.repeat(np.arange(len(grade)), np.diff(first))[used[feature]]
    names, feature = np.unique(feature[used[feature]], return_inverse=True)
    above = grade[:, None] > grades[None, :-1]
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    cuts = np.log(1 / share - 1)
    # The first threshold is free, the others follow at positive distances.
    value = np.concatenate([np.zeros(len(names)), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))])
    speed, size = np.zeros_like(value), np.zeros_like(value)
    n = len(names)
    label = np.searchsorted(grades, grade)
    for step in range(1, steps + 1):
        gaps = np.exp(value[n + 1:])
        cuts = value[n] + np.concatenate([[0], np.cumsum(gaps)])
        position = np.bincount(owner, weights=value[feature], minlength=len(grade))
        tail = 1 / (1 + np.exp(np.clip(cuts[None, :] - position[:, None], -50, 50)))
        full = np.concatenate([np.ones((len(grade), 1)), tail, np.zeros((len(grade), 1))], 1)
        slope = full * (1 - full)
        rows = np.arange(len(grade))
        chance = np.maximum(full[rows, label] - full[rows, label + 1], 1e-9)
        pull = np.zeros_like(full)
        pull[rows, label] = slope[rows, label] / chance
        pull[rows, label + 1] -= slope[rows, label + 1] / chance
        toward = pull.sum(axis=1) / len(grade)
        cut = -pull[:, 1:-1].sum(axis=0) / len(grade)
        ascent = np.concatenate([np.bincount(feature, weights=toward[owner], minlength=n),
                                 [cut.sum()], cut[::-1].cumsum()[::-1][1:] * gaps])
        speed = 0.9 * speed + 0.1 * ascent
        size = 0.999 * size + 0.001 * ascent ** 2
        pace = rate / (np.sqrt(size / (1 - 0.999 ** step)) + 1e-8)
        value += pace * speed / (1 - 0.9 ** step)
        value[:n] = np.sign(value[:n]) * np.maximum(np.abs(value[:n]) - sparse * pace[:n], 0)
    weights = np.zeros(total)
    weights[names] = value[:n]
    return OrdinalModel(grades, weights, value[n] + np.concatenate([[0], np.cumsum(np.exp(value[n + 1:]))]))


def _grade(model: OrdinalModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                value, first = features(piece.column("text"))
                tails = model.tails(np.add.reduceat(model.weights[value], first[:-1]))
                expected = model.grades[0] + tails @ np.diff(model.grades).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(expected),
                     pa.array(list(tails), pa.list_(pa.float64()))],
                    ["doc_id", "expected_grade", "tail_probabilities"])
    return run


def grade_documents(spark: SparkSession, documents: DataFrame, model: OrdinalModel,
                    at_least: float = 0.5) -> DataFrame:
    """The grade of every text.

    Takes ``doc_id`` and ``text`` (other columns are ignored, whatever their
    names) and returns one row per input row: ``doc_id``, ``expected_grade``,
    ``tail_probabilities`` (of a grade above the lowest, above the second, and
    so on) and ``selected``: whether the top grade has a chance of ``at_least``.
    A null text is graded as an empty one.  A model fitted on fewer than two
    grades gives every text that grade (0 if there were no ratings) and selects
    all.
    """
    ship_package(spark)
    kind = dict(documents.dtypes)["doc_id"]
    top = F.element_at("tail_probabilities", -1) if len(model.thresholds) else F.lit(1.0)
    return documents.select("doc_id", "text").mapInArrow(
        _grade(model), f"doc_id {kind}, expected_grade double, tail_probabilities array<double>",
    ).withColumn("selected", top >= at_least)


def graded_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good.

    The model learns from labelled documents that are not held out.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.col("quality") + 1)
    ratings = labels.filter(~is_held_out(F.col("doc_id"))).select("doc_id", grade.alias("grade"))
    return grade_documents(spark, documents, fit_grades(spark, documents, ratings))
