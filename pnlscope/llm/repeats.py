"""Remove passages that an earlier document already holds, by fixed-block anchors.

A passage is ``span`` consecutive words.  Each document is an index of
non-overlapping reference blocks of ``(span + 1) // 2`` words; any passage
holds at least one whole block.  Every rolling window of block length probes
that index, so two documents that share a passage always share a hit inside
it.  Hits are then extended: of all full-length windows over a hit, those that
also start in a document with a smaller ``doc_id`` are repeats, and every word
that a repeat covers goes.  Overlapping repeats add up to the maximal repeated
runs.

How it scales: windows travel as packed byte columns, a few bytes each, routed
by hash to buckets of bounded size (the number of buckets follows the amount
of text).  A passage that recurs within one slice of documents is settled
there, so a passage held by a third of all documents reaches its bucket once
per slice and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlscope.llm.words import mix, slices, split_words
from pnlscope.session import ship_package

SPAN = 13
BUCKET_BYTES = 12 << 20  # text per bucket: about two million windows
NO_ID = -(1 << 63)

_PACKED = "bucket int, ids binary, keys binary, sizes binary, at binary, codes binary, known binary"
_PLACES = "home int, ids binary, keys binary, ends binary, spots binary"
_FOUND = "id long, key long, found binary"


def _pack(values: np.ndarray) -> bytes:
    """Numbers as differences, byte plane by byte plane, which compresses well if most steps are small."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(len(steps), values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


class _Slice:
    """Where the words of one slice of documents belong."""

    def __init__(self, batch: pa.RecordBatch, first: np.ndarray):
        self.ids = batch.column("id").to_numpy()
        self.keys = batch.column("key").to_numpy()
        self.first = first.astype(np.uint32)

    def send(self, bucket: np.ndarray, at: np.ndarray, codes: np.ndarray,
             known: np.ndarray, buckets: int) -> Iterator[tuple]:
        """One row per bucket in use; ``known`` finds ride with one of them."""
        small = np.uint16 if buckets <= 1 << 16 else np.uint32
        order = np.argsort(bucket.astype(small), kind="stable")
        bucket, at, codes = bucket[order], at[order].astype(np.uint32), codes[order]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        home = int(self.keys[0]) % buckets
        found = [(int(bucket[a]), at[a:b], codes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        if len(known) and not any(b == home for b, _, _ in found):
            found.append((home, at[:0], codes[:0]))
        for b, spots, own in found:
            extra = known.astype(np.uint32) if b == home else at[:0]
            used = np.unique(np.searchsorted(self.first, np.concatenate([spots, extra]), side="right")) - 1
            starts = np.stack([self.first[used], self.first[used + 1]], 1).ravel()
            yield (b, _pack(self.ids[used]), self.keys[used].tobytes(), _pack(starts),
                   _pack(spots), own.tobytes(), _pack(extra))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
        ["bucket", "ids", "keys", "sizes", "at", "codes", "known"])


def _groups(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal codes together, and the group starts in it."""
    order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    return order, np.flatnonzero(new)


def _probes(span: int, block: int, buckets: int):
    """Send every window of block length; whether it is a reference block is its code's lowest bit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                words = split_words(piece.column("text"))
                codes, at = words.windows(block)
                text = words.text_of_word()
                enough = words.count[text[at]] >= span
                codes, at = codes[enough], at[enough]
                if not len(at):
                    continue
                indexed = (at - words.first[text[at]]) % block == 0
                order, begin = _groups(codes)
                size = np.diff(begin, append=len(order))
                known = np.sort(at[order[np.repeat(size > 1, size)]])
                indexed = np.maximum.reduceat(indexed[order], begin)
                one = order[begin]
                own = np.sort(one)
                mark = np.zeros(len(at), bool)
                mark[one] = indexed
                codes, at, mark = codes[own], at[own], mark[own]
                bucket = ((codes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                short = (codes.astype(np.uint32) & np.uint32(0xFFFFFFFE)) | mark.astype(np.uint32)
                yield _rows(list(_Slice(piece, words.first).send(
                    bucket.astype(np.int64), at, short, known, buckets)))
    return run


def _extensions(span: int, block: int, buckets: int):
    """Send the full-length windows over each hit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.compute.is_valid(batch.column("found")))
            for piece in slices(batch):
                words = split_words(piece.column("text"))
                codes, at = words.windows(span)
                hits = _spots(piece.column("found"), words.first)
                near = _covered(hits - (span - block), span - block + 1, len(words.code))
                codes, at = codes[near[at]], at[near[at]]
                if not len(at):
                    continue
                document = piece.column("id").to_numpy()[words.text_of_word()[at]]
                order, begin = _groups(codes)
                size = np.diff(begin, append=len(order))
                least = np.repeat(np.minimum.reduceat(document[order], begin), size)
                later = np.zeros(len(at), bool)
                later[order] = document[order] > least
                known, kept = at[later], ~later
                codes, at = codes[kept], at[kept]
                bucket = (mix(codes ^ np.uint64(span)) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                yield _rows(list(_Slice(piece, words.first).send(
                    bucket.astype(np.int64), at, codes, known, buckets)))
    return run


def _spots(found: pa.Array, first: np.ndarray) -> np.ndarray:
    """Word numbers in the slice from each document's packed positions."""
    return np.concatenate([np.zeros(0, np.int64), *(
        _unpack(spots, np.uint32).astype(np.int64) + begin
        for spots, begin in zip(found.to_pylist(), first) if spots is not None)])


def _covered(start: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``length`` words from any start (cut at 0)."""
    steps = np.zeros(total + length + 1, np.int32)
    np.add.at(steps, np.maximum(start, 0), 1)
    np.add.at(steps, start + length, -1)
    return np.cumsum(steps)[:total] > 0


def _meet(wanted, homes: int):
    """Bring a bucket's windows together and send the places that ``wanted`` picks to their documents' homes."""
    def run(table: pa.Table) -> pa.Table:
        ids, keys, spots, codes = [], [], [], []
        sure = []
        width = None
        for row in table.to_pylist():
            starts = _unpack(row["sizes"], np.uint32).reshape(-1, 2)
            own_ids, own_keys = _unpack(row["ids"], np.int64), np.frombuffer(row["keys"], np.int64)
            at, known = _unpack(row["at"], np.uint32), _unpack(row["known"], np.uint32)
            width = len(row["codes"]) // len(at) if len(at) else width
            codes.append(row["codes"])
            for where, settled in ((at, False), (known, True)):
                text = np.searchsorted(starts[:, 0], where, side="right") - 1
                ids.append(own_ids[text])
                keys.append(own_keys[text])
                spots.append(where - starts[text, 0])
                sure.append(np.full(len(where), settled))
        ids, keys, spots, sure = map(np.concatenate, (ids, keys, spots, sure))
        open_ = np.flatnonzero(~sure)
        if len(open_):
            code = np.frombuffer(b"".join(codes), np.uint32 if width == 4 else np.uint64)
            sure[open_[wanted(code, ids[open_])]] = True
        return _send_home(ids[sure], keys[sure], spots[sure], homes)
    return run


def _anchored(code: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Windows that equal a reference block of another document, and those blocks."""
    order, begin = _groups(code >> np.uint32(1))
    size = np.diff(begin, append=len(order))
    indexed = np.bitwise_or.reduceat(code[order] & np.uint32(1), begin) > 0
    several = np.minimum.reduceat(ids[order], begin) < np.maximum.reduceat(ids[order], begin)
    return order[np.repeat(indexed & several, size)]


def _repeated(code: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Windows that a document with a smaller id also holds."""
    order, begin = _groups(code)
    least = np.repeat(np.minimum.reduceat(ids[order], begin), np.diff(begin, append=len(order)))
    return order[ids[order] > least]


def _documents(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each document begins in sorted places, and the end of all."""
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])
    return np.append(np.flatnonzero(new), len(ids))


def _send_home(ids: np.ndarray, keys: np.ndarray, spots: np.ndarray, homes: int) -> pa.Table:
    """One row for each group of documents instead of one for each document and bucket."""
    home = (mix(ids.view(np.uint64)) % np.uint64(homes)).astype(np.int32)
    order = np.lexsort((spots, keys, ids, home))
    home, ids, keys, spots = home[order], ids[order], keys[order], spots[order].astype(np.uint32)
    cuts = np.append(np.flatnonzero(np.diff(home, prepend=-1)), len(home))
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        begin = _documents(ids[a:b], keys[a:b])
        rows.append({"home": int(home[a]), "ids": _pack(ids[a:b][begin[:-1]]),
                     "keys": keys[a:b][begin[:-1]].tobytes(), "ends": _pack(begin[1:]),
                     "spots": _pack(spots[a:b])})
    return pa.Table.from_pylist(rows, pa.schema([("home", pa.int32()), *(
        (name, pa.binary()) for name in ("ids", "keys", "ends", "spots"))]))


def _at_home(table: pa.Table) -> pa.Table:
    """All places of each document, one row for each."""
    ids, keys, spots = [], [], []
    for row in table.to_pylist():
        count = np.diff(_unpack(row["ends"], np.int64), prepend=0)
        ids.append(np.repeat(_unpack(row["ids"], np.int64), count))
        keys.append(np.repeat(np.frombuffer(row["keys"], np.int64), count))
        spots.append(_unpack(row["spots"], np.uint32))
    ids, keys, spots = map(np.concatenate, (ids, keys, spots))
    order = np.lexsort((spots, keys, ids))
    ids, keys, spots = ids[order], keys[order], spots[order]
    begin = _documents(ids, keys)
    return pa.table({"id": ids[begin[:-1]], "key": keys[begin[:-1]], "found": pa.array(
        [_pack(spots[a:b]) for a, b in zip(begin[:-1], begin[1:])], pa.binary())})


def _remove(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                words = split_words(piece.column("text"))
                gone = _covered(_spots(piece.column("found"), words.first), span, len(words.code))
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), pa.array(words.count), pa.array(removed),
                     pa.array(_kept_texts(words, ~gone), pa.string())],
                    ["id", "n_words", "n_removed", "kept_text"])
    return run


def _kept_texts(words, kept: np.ndarray) -> list[str]:
    """The kept words of each text joined by one space."""
    size = len(words.data)
    steps = np.zeros(size + 1, np.int8)
    steps[words.start[kept]] += 1
    steps[words.end[kept]] -= 1
    inside = np.cumsum(steps[:size], dtype=np.int8).astype(bool)
    # Each kept word is followed by one separator; the last of a text is cut off again.
    length = (words.end - words.start)[kept]
    out = np.full(int(length.sum()) + len(length), 0x20, np.uint8)
    letters = np.ones(len(out), bool)
    letters[np.cumsum(length + 1) - 1] = False
    out[letters] = words.data[inside]
    ends = np.concatenate([[0], np.cumsum(length + 1)])[
        np.concatenate([[0], np.cumsum(kept)])[words.first]]
    data = out.tobytes()
    return [data[a:max(a, b - 1)].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]


def remove_repeated_passages(spark: SparkSession, documents: DataFrame,
                             span: int = SPAN) -> DataFrame:
    """Each document without the words that a repeated passage covers.

    Takes ``doc_id`` and ``text`` (other columns are ignored, whatever their
    names) and returns one row per input row: ``doc_id, n_words, n_removed,
    kept_text``.  A word goes if a window of ``span`` consecutive words covers
    it whose sequence also starts in a document with a smaller ``doc_id``;
    windows are judged on the input.  Null and empty texts have no words.  Of
    documents with equal ``doc_id`` none is earlier, so rows repeated with one
    id keep their words; a document with a null ``doc_id`` counts as the first
    of all.  Texts shorter than ``span`` words never change.
    """
    ship_package(spark)
    block = (span + 1) // 2
    # Both joins below read exactly these columns, so that the texts are shuffled once for the two.
    docs = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                            F.xxhash64("text").alias("key"), "text")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1

    hits = (docs.mapInArrow(_probes(span, block, buckets), _PACKED)
            .groupBy("bucket").applyInArrow(_meet(_anchored, buckets), _PLACES)
            .groupBy("home").applyInArrow(_at_home, _FOUND))
    repeats = (docs.join(hits, ["id", "key"], "left").select("id", "key", "text", "found")
               .mapInArrow(_extensions(span, block, buckets), _PACKED)
               .groupBy("bucket").applyInArrow(_meet(_repeated, buckets), _PLACES)
               .groupBy("home").applyInArrow(_at_home, _FOUND))
    return (docs.join(repeats, ["id", "key"], "left").select("id", "key", "text", "found")
            .mapInArrow(_remove(span), "id long, n_words long, n_removed long, kept_text string")
            .select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept_text"))


def repeated_passage_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document before and after removal, and a digest of what stays."""
    kept = remove_repeated_passages(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
