"""Periodic runs of words: stretches that repeat a shorter one at least three times.

A run of period ``q`` is at least ``3 q`` words long, so if boundaries lie no
more than ``q`` words apart, one of them has ``q`` words of the run on either
side.  Periods are therefore searched by octave: those from ``s`` to ``2 s``
at boundaries ``s`` words apart, each in a tile that reaches a few times ``s``
to both sides.  Short periods need many small tiles and long ones few large
tiles, so every octave costs about the same and none compares all pairs of
words.

At a boundary the Z-function tells for each period how many words on from it
agree with those a period earlier, and a second one does so backwards.  Both
are found for all periods of a tile together by bisection on prefix hashes.  A
tile sees only its part of a run.  These fragments are shuffled by document
and period, and those that overlap by a period are stitched into whole runs.
A long document is itself cut into overlapping tiles, larger ones for longer
periods, which are dealt over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pnlscope.llm.pieces import ranges
from pnlscope.llm.words import slices, split_words
from pnlscope.session import ship_package

SHORTEST = 24  # words in a run
REPEATS = 3  # periods in a run
REACH = 4  # a tile reaches so many times its boundaries' distance beyond the periods
PAIRS_AT_ONCE = 1 << 20  # boundaries times periods
LONG_TEXT = 1 << 20  # bytes from which a document's tiles are separate rows
TILE = 1 << 16  # words in the smallest of these
OCTAVES = 4  # searched in one of these

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FRAGMENTS = "id long, key long, period long, begin long, end long"


class Prefixes:
    """Prefix hashes of word codes, which compare two stretches of any length at once."""

    def __init__(self, codes: np.ndarray):
        self.power = np.full(len(codes) + 1, _BASE)
        self.power[0] = 1
        self.power = np.cumprod(self.power, dtype=np.uint64)
        self.total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.power[:-1], out=self.total[1:])

    def same(self, begin: np.ndarray, period: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether ``length`` words from ``begin`` on equal those a period later."""
        later = begin + period
        return ((self.total[begin + length] - self.total[begin]) * self.power[period]
                == self.total[later + length] - self.total[later])

    def agreement(self, place: np.ndarray, period: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``place`` on (``step`` 1) or before it (-1) equal those a period later."""
        low, high = np.zeros(len(place), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.same(place if step > 0 else place - middle, period, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def octave_fragments(words: Prefixes, first: np.ndarray, last: np.ndarray, own: np.ndarray,
                     distance: int) -> Iterator[np.ndarray]:
    """What the tiles of one octave see of runs: document, period, begin and end in each column.

    ``own`` is the document of each boundary; documents lie end to end, from
    ``first`` to ``last`` word.  The periods are ``distance`` to twice that.
    """
    boundary = np.arange(0, len(own) * distance, distance)
    large = last[own] - first[own] >= max(SHORTEST, REPEATS * distance)
    usable = large & (boundary - distance >= first[own]) & (boundary + distance <= last[own])
    boundary, own = boundary[usable], own[usable]
    periods = np.arange(distance, 2 * distance)
    rows = max(PAIRS_AT_ONCE // distance, 1)
    for a in range(0, len(boundary), rows):
        at, doc = boundary[a:a + rows, None], own[a:a + rows, None]
        begin = at - periods
        inside = begin >= first[doc]
        # Only periods at which the next few words agree are looked at more closely.
        near = inside & words.same(np.where(inside, begin, first[doc]), np.where(inside, periods, 0), distance)
        row, column = np.nonzero(near)
        if not len(row):
            continue
        at, doc, period = at[row, 0], doc[row, 0], periods[column]
        begin = at - period
        on = words.agreement(begin, period, np.minimum(last[doc] - at, REACH * distance), 1)
        kept = on >= period
        at, doc, period, begin, on = at[kept], doc[kept], period[kept], begin[kept], on[kept]
        back = words.agreement(begin, period, np.minimum(begin - first[doc], REACH * distance), -1)
        yield np.stack([doc, period, begin - back, at + on], 1)


def stitch(fragments: np.ndarray) -> np.ndarray:
    """Join fragments of one document and period that overlap by a period or more."""
    if not len(fragments):
        return fragments
    fragments = fragments[np.lexsort((fragments[:, 2], fragments[:, 1], fragments[:, 0]))]
    doc, period, begin, end = fragments.T
    # Ends are made comparable across groups, so that one running maximum serves all.
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (period[1:] != period[:-1])
    offset = np.cumsum(new) * (int(end.max()) + 1)
    reached = np.maximum.accumulate(end + offset)
    new[1:] |= begin[1:] + offset[1:] + period[1:] > reached[:-1]
    start = np.flatnonzero(new)
    return np.stack([doc[start], period[start], begin[start], np.maximum.reduceat(end, start)], 1)


def fragments_of(codes: np.ndarray, first: np.ndarray, least: int = 1, most: int | None = None) -> np.ndarray:
    """Stitched fragments of documents end to end, with word codes ``codes``; ``first`` has an entry more.

    Boundaries are ``least`` to ``most`` words apart, powers of two.
    """
    words, found = Prefixes(codes), [np.zeros((0, 4), np.int64)]
    longest = int(np.diff(first).max(initial=0))
    distance = least
    while REPEATS * distance <= longest and (most is None or distance <= most):
        own = np.searchsorted(first, np.arange(0, len(codes), distance), side="right") - 1
        octave = [np.zeros((0, 4), np.int64)]
        octave += octave_fragments(words, first[:-1], first[1:], own, distance)
        found.append(stitch(np.concatenate(octave)))
        distance *= 2
    found = np.concatenate(found)
    found[:, 2:] -= first[found[:, 0], None]
    return found


def _as_batch(ids: np.ndarray, keys: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (ids[found[:, 0]], keys[found[:, 0]], *found[:, 1:].T)],
        ["id", "key", "period", "begin", "end"])


def _search_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch):
            words = split_words(piece.column("text"))
            yield _as_batch(*(piece.column(c).to_numpy() for c in ("id", "key")),
                            fragments_of(words.code, words.first))


def tiles(count: int) -> Iterator[tuple[int, int, int, int]]:
    """Overlapping tiles of ``count`` words: begin, end, and the distances of boundaries to use there."""
    least = 1
    while REPEATS * least <= count:
        most = least << (OCTAVES - 1)
        # A run of three periods that a tile cuts off lies whole in the next one.
        overlap = 2 * REPEATS * most
        size = max(TILE, 4 * overlap)
        for begin in range(0, max(count - overlap, 1), size - overlap):
            yield begin, min(begin + size, count), least, most
        least = 2 * most


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            codes = split_words(batch.column("text").slice(row, 1)).code
            for begin, end, least, most in tiles(len(codes)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, 1), batch.column("key").slice(row, 1),
                     *(pa.array([x], pa.int64()) for x in (begin, least, most)),
                     pa.array([codes[begin:end].tobytes()], pa.binary())],
                    ["id", "key", "offset", "least", "most", "codes"])


def _search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            codes = np.frombuffer(batch.column("codes")[row].as_buffer(), np.uint64)
            found = fragments_of(codes, np.array([0, len(codes)]),
                                 batch.column("least")[row].as_py(), batch.column("most")[row].as_py())
            found[:, 2:] += batch.column("offset")[row].as_py()
            yield _as_batch(*(batch.column(c).slice(row, 1).to_numpy() for c in ("id", "key")), found)


def _whole_runs(fragments: DataFrame) -> DataFrame:
    """Runs of each document from what the tiles saw: ``id, key, runs``."""
    before = Window.partitionBy("id", "key", "period").orderBy("begin", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    stitched = (fragments
                .withColumn("new", F.coalesce(F.col("begin") + F.col("period") > reached, F.lit(True)).cast("int"))
                .withColumn("run", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("id", "key", "period", "run").agg(F.min("begin").alias("start"), F.max("end").alias("end")))
    length = F.col("end") - F.col("start")
    # A run also repeats with multiples of its period; the smallest counts.
    return (stitched.filter(length >= F.greatest(F.lit(SHORTEST), REPEATS * F.col("period")))
            .groupBy("id", "key", "start", "end").agg(F.min("period").alias("period"))
            .groupBy("id", "key").agg(F.sort_array(F.collect_list(
                F.struct("start", length.alias("length"), "period"))).alias("runs")))


def _kept_text(text: pa.Array, runs: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each text's words outside the repeated parts of its runs, joined by one space, and its number of words."""
    words = split_words(text)
    run = runs.flatten()
    text_of_run = np.repeat(np.arange(len(text)), runs.value_lengths().fill_null(0).to_numpy())
    start, length, period = (run.field(c).to_numpy() for c in ("start", "length", "period"))
    change = np.zeros(len(words.code) + 1, np.int64)
    np.add.at(change, words.first[text_of_run] + start + period, 1)
    np.add.at(change, words.first[text_of_run] + start + length, -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    # Each kept word is taken with the byte after it, which becomes the space.
    size = words.end[kept] - words.start[kept] + 1
    data = np.append(words.data, np.uint8(0x20))[ranges(words.start[kept], size)]
    ends = np.cumsum(size)
    data[ends - 1] = 0x20
    upto = np.concatenate([[0], ends])[np.searchsorted(kept, words.first)]
    last = upto[1:][np.diff(upto) > 0] - 1
    inside = np.ones(len(data), bool)
    inside[last] = False
    offsets = upto - np.searchsorted(last, upto)
    data = data[inside]
    return pa.Array.from_buffers(pa.large_string(), len(text), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string()), words.count


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch):
            text, count = _kept_text(piece.column("text"), piece.column("runs"))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(count), piece.column("runs"), text],
                                             ["doc_id", "n_words", "runs", "text"])


def collapse_periodic_runs(spark: SparkSession, documents: DataFrame, long_text: int = LONG_TEXT) -> DataFrame:
    """The periodic runs of each whole text, and the text with only the first period of each.

    Takes ``doc_id`` and ``text``; other columns are ignored, whatever their
    names.  A run is a longest stretch of at least ``SHORTEST`` words in which
    words a period apart are equal, at least ``REPEATS`` periods long, with
    its smallest period.  Returns one row per input row, repeated ones too:
    ``doc_id, n_words, runs, text``, with ``start`` (word number from 0),
    ``length`` and ``period`` of each run in order, and the kept words joined
    by one space.  Null and empty texts have no words, no runs and an empty
    text.  Texts from ``long_text`` bytes on are searched by several tasks.
    """
    ship_package(spark)
    doc_id = F.col("doc_id").cast("long")
    docs = documents.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(0)).alias("id"),
                            F.xxhash64("text").alias("key"), "text")
    texts, long = docs.select("id", "key", "text"), F.octet_length("text") >= long_text
    fragments = texts.filter(~long).mapInArrow(_search_texts, _FRAGMENTS).unionByName(
        texts.filter(long).mapInArrow(_cut_texts, "id long, key long, offset long, least long, most long, codes binary")
        .repartition("id", "key", "offset", "least").mapInArrow(_search_tiles, _FRAGMENTS))
    kind = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return (docs.join(_whole_runs(fragments), ["id", "key"], "left")
            .select("doc_id", "text", F.coalesce("runs", F.array().cast(kind)).alias("runs"))
            .mapInArrow(_collapse, f"doc_id long, n_words long, runs {kind}, text string"))


def run_digest(collapsed: DataFrame) -> DataFrame:
    """Number and digest of each document's runs, its most repeated run, and a digest of the kept text."""
    def more_repeated(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]),
                      run).otherwise(best)

    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    best = F.aggregate("runs", F.get("runs", F.lit(0)), more_repeated)
    return collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
