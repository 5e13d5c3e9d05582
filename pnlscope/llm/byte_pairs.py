"""Byte-level BPE encoding and decoding of whole texts.

Short texts are encoded where they lie.  A long text is cut into overlapping
chunks that are spread over the cluster.  Each chunk is split into pre-tokens
from its own start, which may fall inside one; as the split only depends on
the text ahead, it agrees with the true split from the first boundary that the
chunk before also has.  There the chunks are stitched.  Decoding joins the raw
bytes of the tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlscope.llm.words import slices
from pnlscope.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16  # characters
OVERLAP = 256

_SPLIT = regex.compile(PATTERN)
_GAP = regex.compile(r"\S\s")
_BLANK = regex.compile(r"\s")  # unlike str.isspace, as the pattern sees it
_LONG_BLANK = regex.compile(r"\s{10000,}")


def default_ranks() -> str:
    """The rank file that the environment's tokenizer folder holds."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Encoder:
    """Encodes texts that may hold very long runs of white space.

    The tokenizer's pattern needs stack space for every character of such a
    run.  So the run, which is one pre-token but for its last character if
    another one follows, is encoded by itself, without the pattern.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._texts, self._runs = (tiktoken.Encoding(
            "ranks", pat_str=pattern, special_tokens={}, mergeable_ranks=ranks) for pattern in (PATTERN, r"(?s:.+)"))

    def encode_ordinary(self, text: str) -> list[int]:
        ids, place = [], 0
        for run in _LONG_BLANK.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._texts.encode_ordinary(text[place:run.start()])
            ids += self._runs.encode_ordinary(text[run.start():end])
            place = end
        return ids + self._texts.encode_ordinary(text[place:])


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> Encoder:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return Encoder({base64.b64decode(a): int(b) for a, b in pairs})


def cut(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[tuple[str, int, int]]:
    """Overlapping chunks: the text, where its first sure boundary is, and where the next chunk starts.

    A boundary is sure between a visible character and white space, as no
    pre-token spans the two.  Every overlap ends with one, so neighbours always
    agree somewhere.  The last chunk has no next one (-1).
    """
    out, start, sure = [], 0, 0
    while True:
        gap = _GAP.search(text, start + chunk) if start + chunk < len(text) else None
        if gap is None:
            out.append((text[start:], sure - start, -1))
            return out
        end = gap.start() + 1
        following = max(start + chunk, end - overlap)
        out.append((text[start:end + 1], sure - start, following - start))
        start, sure = following, end


def encode_chunk(encoder: Encoder, text: str, sure: int, following: int) -> dict:
    """Ids of a chunk from each boundary where it may be joined, up to where the next one takes over."""
    starts = [m.start() for m in _SPLIT.finditer(text)]
    end, join = len(text), -1
    if following >= 0:
        theirs = {following + m.start() for m in _SPLIT.finditer(text[following:])}
        end = next(p for p in starts if p >= max(following, sure, 1) and p in theirs
                   and not _BLANK.match(text[p - 1]))
        join = end - following
    head, places, counts = [], [], []
    own = [p for p in starts if p < sure] + [sure]
    for a, b in zip(own, own[1:]):
        places.append(a)
        counts.append(len(head))
        head += encoder.encode_ordinary(text[a:b])
    places.append(sure)
    counts.append(len(head))
    return {"places": places, "counts": counts, "join": join,
            "ids": head + encoder.encode_ordinary(text[sure:end])}


def stitch(chunks: list[dict]) -> np.ndarray:
    """Ids of a whole text from its chunks in order."""
    out, place = [], 0
    for chunk in chunks:
        skip = chunk["counts"][chunk["places"].index(place)]
        out.append(np.asarray(chunk["ids"][skip:], np.int32))
        place = chunk["join"]
    return np.concatenate(out)


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.zeros(0, np.int32)]).astype(np.int32))


def _encode_short(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            for piece in slices(batch):
                ids = [np.asarray(encoder.encode_ordinary(text or ""), np.int32)
                       for text in piece.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), _id_lists(ids)],
                                                 ["doc_id", "token_ids"])
    return run


def _cut_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            chunks = cut(batch.column("text")[row].as_py())
            text, sure, following = zip(*chunks)
            n = len(chunks)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("doc_id")[row].as_py()] * n, pa.int64()),
                 pa.array([batch.column("key")[row].as_py()] * n, pa.int64()),
                 pa.array(range(n), pa.int32()), pa.array(text), pa.array(sure, pa.int32()),
                 pa.array(following, pa.int32())],
                ["doc_id", "key", "chunk", "text", "sure", "following"])


def _encode_chunks(ranks: bytes):
    kinds = [("places", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())),
             ("join", pa.int32()), ("ids", pa.list_(pa.int32()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            for piece in slices(batch):
                done = [encode_chunk(encoder, r["text"], r["sure"], r["following"])
                        for r in piece.select(["text", "sure", "following"]).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(c) for c in ("doc_id", "key", "chunk")),
                     *(pa.array([d[name] for d in done], kind) for name, kind in kinds)],
                    ["doc_id", "key", "chunk", *(name for name, _ in kinds)])
    return run


def _stitch_text(table: pa.Table) -> pa.Table:
    chunks = table.sort_by("chunk").select(["places", "counts", "join", "ids"]).to_pylist()
    return pa.table({"doc_id": table.column("doc_id").slice(0, 1), "token_ids": _id_lists([stitch(chunks)])})


def encode(spark: SparkSession, documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``doc_id, token_ids``.

    Takes ``doc_id`` and ``text``; other columns are ignored, whatever their
    names.  ``ranks`` is a rank file on the driver (the environment's by
    default).  Null and empty texts have no tokens, and strings that look like
    special tokens are ordinary text.  Every input row gives one row, repeated
    ones too.
    """
    ship_package(spark)
    with open(ranks or default_ranks(), "rb") as file:
        table = file.read()
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > CHUNK
    short = docs.filter(~is_long).mapInArrow(_encode_short(table), "doc_id long, token_ids array<int>")
    row = F.monotonically_increasing_id().alias("key")
    chunks = (docs.select("doc_id", row, "text").filter(is_long)
              .mapInArrow(_cut_long, "doc_id long, key long, chunk int, text string, sure int, following int")
              .repartition("key", "chunk")
              .mapInArrow(_encode_chunks(table), "doc_id long, key long, chunk int, places array<int>, "
                                                 "counts array<int>, join int, ids array<int>"))
    return short.unionByName(chunks.groupBy("key").applyInArrow(
        _stitch_text, "doc_id long, token_ids array<int>"))


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all tokens end to end, with each token's start and length."""
    pairs = sorted((int(b), base64.b64decode(a)) for a, b in map(bytes.split, ranks.splitlines()) if a)
    length = np.zeros(pairs[-1][0] + 1, np.int64)
    length[[i for i, _ in pairs]] = [len(t) for _, t in pairs]
    return np.frombuffer(b"".join(t for _, t in pairs), np.uint8), np.cumsum(length) - length, length


def decode_bytes(ranks: bytes, ids: np.ndarray) -> bytes:
    """The raw bytes of the tokens, end to end."""
    data, start, length = _token_bytes(ranks)
    size = length[ids]
    end = np.cumsum(size)
    return data[np.arange(int(end[-1]) if len(end) else 0) + np.repeat(start[ids] - (end - size), size)].tobytes()


def _digest(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        largest = len(_token_bytes(ranks)[1])
        names = np.array([f"{i} ".encode() for i in range(largest)])
        names = names.view(np.uint8).reshape(largest, -1)
        for batch in batches:
            count, left, right = [], [], []
            for row in batch.column("token_ids"):
                ids = row.values.to_numpy()
                text = names[ids].ravel()
                count.append(len(ids))
                left.append(hashlib.sha256(text[text != 0][:-1].tobytes()).hexdigest())
                right.append(hashlib.sha256(decode_bytes(ranks, ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(left, pa.string()),
                 pa.array(right, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def decode(spark: SparkSession, tokens: DataFrame, ranks: str | None = None) -> DataFrame:
    """The texts of ``doc_id, token_ids`` rows as ``doc_id, data binary``; null ids give no bytes."""
    ship_package(spark)
    with open(ranks or default_ranks(), "rb") as file:
        table = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [decode_bytes(table, np.asarray(row.as_py() or [], np.int64))
                    for row in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(data, pa.binary())],
                                             ["doc_id", "data"])
    return tokens.select(F.col("doc_id").cast("long").alias("doc_id"), "token_ids").mapInArrow(
        run, "doc_id long, data binary")


def token_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    tokens = encode(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    with open(default_ranks(), "rb") as file:
        table = file.read()
    return tokens.mapInArrow(_digest(table), "doc_id long, n_tokens long, ids_sha256 string, "
                                             "decoded_sha256 string")
