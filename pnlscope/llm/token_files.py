"""Token ids of a corpus as binary files that a training job can seek in.

A folder holds shards and ``index.json``, which lists them in order with the
number of documents and ids before each.  Documents lie in ascending order of
their ids.  A shard is a run of little-endian unsigned token ids (16 or 32
bits wide), end to end, followed by

* where each document ends, Elias-Fano coded,
* the document ids less the smallest one, Elias-Fano coded,
* a JSON trailer with the places of these parts, and its length in 8 bytes.

Elias-Fano code splits each of ``n`` ascending numbers below ``u`` into low
bits, stored as they are, and high bits, stored as gaps in unary: about
``2 + log2(u / n)`` bits a number instead of 64.  Selecting the ``i``-th one
in the unary part gives any number directly; the places of some of them are
stored, so a look-up reads a few hundred bits.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pnlscope.llm.pieces import coded_pieces, one_core, ranges
from pnlscope.llm.staging import small_batches
from pnlscope.llm.words import separators, slices, text_bytes
from pnlscope.session import new_work_dir, ship_package

TEXT_PER_SHARD = 128 << 20  # bytes of text aimed at
IDS_PER_SHARD = 1 << 28  # a shard that reaches this many ids is closed, and another one begun
IDS_AT_ONCE = 1 << 21  # ids that a reader holds, but for a longer document
KNOWN_WORDS = 5 << 17  # after so many distinct words a task forgets their ids
TEXT_AT_ONCE = 2 << 20  # bytes of text encoded in one go, but for a longer document
WORDS_PER_LINE = 64  # encoded in one call
SAMPLED = 256  # every so many numbers, the place of the high part is stored

_DOCUMENTS = "doc_id long, start long, token_ids array<int>"


class EliasFano:
    """Ascending numbers, each of which can be read without the ones before it."""

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray, places: np.ndarray):
        self.count, self.width, self.low, self.high, self.places = count, width, low, high, places

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        count = len(values)
        width = max(int(values[-1]) // count, 1).bit_length() - 1 if count else 0
        low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        return cls(count, width, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLED].astype("<i8"))

    def select(self, begin: int, end: int) -> np.ndarray:
        """The numbers from place ``begin`` up to, but not including, ``end``."""
        if begin >= end:
            return np.zeros(0, np.uint64)
        block, last = begin // SAMPLED, -(-end // SAMPLED)
        start = int(self.places[block])
        stop = int(self.places[last]) if last < len(self.places) else 8 * len(self.high)
        bits = np.unpackbits(self.high[start // 8:-(-stop // 8)], bitorder="little")[start % 8:]
        ones = np.flatnonzero(bits)[begin - block * SAMPLED:end - block * SAMPLED] + start
        high = (ones - np.arange(begin, end)).astype(np.uint64) << np.uint64(self.width)
        if not self.width:
            return high
        start, stop = begin * self.width, end * self.width
        bits = np.unpackbits(self.low[start // 8:-(-stop // 8)], bitorder="little")[start % 8:]
        bits = bits[:stop - start].reshape(-1, self.width).astype(np.uint64)
        return high | (bits << np.arange(self.width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def parts(self) -> list[bytes]:
        return [self.low.tobytes(), self.high.tobytes(), self.places.tobytes()]

    @classmethod
    def read(cls, file: pa.NativeFile, place: dict) -> EliasFano:
        file.seek(place["at"])
        low, high, places = (np.frombuffer(file.read(n), kind)
                             for n, kind in zip(place["bytes"], (np.uint8, np.uint8, "<i8")))
        return cls(place["count"], place["width"], low, high, places)


class ShardWriter:
    """Writes one shard; ids go to the file as they come, only the documents' sizes are kept."""

    def __init__(self, path: str, width: int):
        files, where = pa.fs.FileSystem.from_uri(path)
        self.file, self.kind, self.ids = files.open_output_stream(where), f"<u{width}", 0
        self.ends, self.doc_ids, self.nulls = [], [], 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
        self.file.write(ids.astype(self.kind).tobytes())
        self.ends.append(ends + self.ids)
        self.ids += len(ids)
        self.nulls += doc_ids.null_count
        self.doc_ids.append(doc_ids.drop_null().to_numpy())

    def close(self) -> int:
        """Finish the file and return its number of documents."""
        doc_ids = np.concatenate(self.doc_ids)
        least = int(doc_ids[0]) if len(doc_ids) else 0
        trailer = {"format": "token-shard-1", "id_bytes": int(self.kind[-1]), "ids": self.ids,
                   "null_doc_ids": self.nulls, "least_doc_id": least}
        at = self.ids * trailer["id_bytes"]
        # Unsigned, as ids from both ends of the 64-bit range can be further apart than 2**63.
        relative = doc_ids.astype(np.uint64) - np.uint64(least % (1 << 64))
        for name, values in (("ends", np.concatenate(self.ends)), ("doc_ids", relative)):
            coded = EliasFano.encode(values)
            parts = coded.parts()
            trailer[name] = {"at": at, "bytes": [len(p) for p in parts], "count": coded.count, "width": coded.width}
            at += sum(trailer[name]["bytes"])
            self.file.write(b"".join(parts))
        text = json.dumps(trailer).encode()
        self.file.write(text + len(text).to_bytes(8, "little"))
        self.file.close()
        return trailer["ends"]["count"]


class Shard:
    """An open shard."""

    def __init__(self, path: str):
        files, where = pa.fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(where)
        size = self.file.size()
        self.file.seek(size - 8)
        length = int.from_bytes(self.file.read(8), "little")
        self.file.seek(size - 8 - length)
        self.about = json.loads(self.file.read(length))
        self.ends = EliasFano.read(self.file, self.about["ends"])
        self.doc_ids = EliasFano.read(self.file, self.about["doc_ids"])

    def bounds(self, begin: int, end: int) -> np.ndarray:
        """Where the documents from ``begin`` to ``end`` start, and where the last of them ends."""
        found = self.ends.select(max(begin - 1, 0), end).astype(np.int64)
        return found if begin else np.concatenate([[0], found])

    def documents(self, begin: int, end: int) -> pa.Array:
        nulls = self.about["null_doc_ids"]
        found = self.doc_ids.select(max(begin - nulls, 0), max(end - nulls, 0))
        found = (found + np.uint64(self.about["least_doc_id"] % (1 << 64))).astype(np.int64)
        return pa.concat_arrays([pa.nulls(max(min(end, nulls) - begin, 0), pa.int64()), pa.array(found)])

    def token_ids(self, begin: int, end: int) -> np.ndarray:
        width = self.about["id_bytes"]
        self.file.seek(begin * width)
        return np.frombuffer(self.file.read((end - begin) * width), f"<u{width}")


class WordEncoder:
    """Encodes texts by a tokenizer that drops white space, and each of their words only once.

    Known words lie in an Arrow array, which takes less memory than a dictionary of strings.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.count = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _learn(self, new: pa.Array) -> None:
        ids, count, words = [self.ids], [self.count], new.to_numpy(zero_copy_only=False).tolist()
        for first in range(0, len(words), WORDS_PER_LINE):
            line = words[first:first + WORDS_PER_LINE]
            done = self.tokenizer.encode(" ".join(line), add_special_tokens=False)
            begin = np.cumsum([0, *(len(word) + 1 for word in line[:-1])])
            at = np.array([a for a, _ in done.offsets], np.int64)
            ids.append(np.array(done.ids, np.uint32))
            count.append(np.bincount(np.searchsorted(begin, at, side="right") - 1, minlength=len(line)))
        self.words = pa.concat_arrays([self.words, new])
        self.ids, self.count = np.concatenate(ids), np.concatenate(count)

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids up to the end of each text."""
        data, offsets = text_bytes(text)
        blank = separators(data)
        starts = np.ones(len(data), bool)
        starts[1:] = ~blank[1:] & blank[:-1]
        starts[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(starts)
        which, words = coded_pieces(data, starts)
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        number = pc.index_in(words, self.words)
        unknown, known = number.is_null(), len(self.words)
        self._learn(words.filter(unknown))
        number = number.fill_null(0).to_numpy().astype(np.int64)
        number[unknown.to_numpy(zero_copy_only=False)] = np.arange(known, len(self.words))
        which = number[which]
        own = self.count[which]
        total = np.concatenate([[0], np.cumsum(own)])
        first = (np.cumsum(self.count) - self.count)[which]
        return self.ids[ranges(first, own)], total[np.searchsorted(starts, offsets[1:])]


def _write_shards(tokenizer: bytes, end_id: int, folder: str, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one_core()
        encoder, part = WordEncoder(Tokenizer.from_buffer(tokenizer)), TaskContext.get().partitionId()
        open_shard, done = None, []

        def close():
            done.append((part, len(done), name, open_shard.close(), open_shard.ids))

        for batch in batches:
            for piece in slices(batch, limit=TEXT_AT_ONCE):
                if open_shard is None:
                    # A repeated attempt of this task writes another file; the index names only one.
                    name = f"part-{part:05d}-{len(done)}-{uuid.uuid4().hex[:12]}.tokens"
                    open_shard = ShardWriter(f"{folder}/{name}", width)
                ids, ends = encoder.encode(piece.column("text"))
                ends = ends + np.arange(1, len(ends) + 1)
                closed = np.full(int(ends[-1]), end_id, np.uint32)
                inside = np.ones(len(closed), bool)
                inside[ends - 1] = False
                closed[inside] = ids
                open_shard.add(piece.column("doc_id"), closed, ends)
                if open_shard.ids >= IDS_PER_SHARD:
                    close()
                    open_shard = None
        if open_shard is not None:
            close()
        if done:
            kinds = (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)],
                                             ["part", "number", "file", "documents", "ids"])
    return run


def write_token_files(spark: SparkSession, documents: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Encode every whole text and write all ids to a new ``folder``, each document closed by ``end_id``.

    Takes ``doc_id`` and ``text``; other columns are ignored, whatever their
    names.  ``tokenizer`` is a tokenizer file on the driver that drops white
    space.  Documents go in ascending order of ``doc_id``, null ids first and
    repeated ones side by side; each row is a document of its own.  A null or
    empty text has only the ``end_id``, and an empty table gives an index
    without shards.  Executors write the shards, so ``folder`` must be storage
    that they share and that Arrow can open.
    """
    ship_package(spark)
    with open(tokenizer, "rb") as file:
        table = file.read()
    encoder = Tokenizer.from_buffer(table)
    apart = [encoder.encode(x, add_special_tokens=False).ids for x in ("one \n two", "one", "two")]
    if apart[0] != apart[1] + apart[2]:
        raise ValueError("the tokenizer does not drop white space")
    width = 2 if max(encoder.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(total // TEXT_PER_SHARD) + 1, spark.sparkContext.defaultParallelism)
    files, where = pa.fs.FileSystem.from_uri(folder)
    files.create_dir(where)
    order = ["doc_id", F.xxhash64("text")]
    with small_batches(spark):
        rows = (docs.repartitionByRange(shards, *order).sortWithinPartitions(*order)
                .mapInArrow(_write_shards(table, end_id, folder, width),
                            "part int, number int, file string, documents long, ids long").collect())
    index, documents_before, ids_before = [], 0, 0
    for row in sorted(rows, key=lambda r: (r["part"], r["number"])):
        index.append({"file": row["file"], "documents_before": documents_before, "ids_before": ids_before,
                      "documents": row["documents"], "ids": row["ids"]})
        documents_before += row["documents"]
        ids_before += row["ids"]
    with files.open_output_stream(f"{where}/index.json") as file:
        file.write(json.dumps({"documents": documents_before, "ids": ids_before, "shards": index}).encode())


def _read_shards(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, begin = Shard(f"{folder}/{row['file']}"), row["begin"]
                bounds = shard.bounds(begin, row["end"])
                while begin < row["end"]:
                    own = bounds[begin - row["begin"]:]
                    count = max(int(np.searchsorted(own, own[0] + IDS_AT_ONCE, side="right")) - 1, 1)
                    own = own[:count + 1]
                    ids = shard.token_ids(int(own[0]), int(own[-1])).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [shard.documents(begin, begin + count), pa.array(own[:-1] + row["ids_before"]),
                         pa.ListArray.from_arrays((own - own[0]).astype(np.int32), ids)],
                        ["doc_id", "start", "token_ids"])
                    begin += count
    return run


def read_token_files(spark: SparkSession, folder: str, documents_per_task: int = 1 << 14,
                     then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
                     schema: str = _DOCUMENTS) -> DataFrame:
    """The documents of ``write_token_files``: ``doc_id, start, token_ids``.

    ``start`` is the number of ids in all documents before this one.  A task
    looks up where its documents lie and reads only their ids.  ``then`` can
    turn the batches into others, of ``schema``, before they leave the Python
    worker.
    """
    ship_package(spark)
    files, where = pa.fs.FileSystem.from_uri(folder)
    with files.open_input_stream(f"{where}/index.json") as file:
        shards = json.loads(file.read())["shards"]
    parts = [(s["file"], begin, min(begin + documents_per_task, s["documents"]), s["ids_before"])
             for s in shards for begin in range(0, s["documents"], documents_per_task)]
    rows = spark.createDataFrame(parts, "file string, begin long, end long, ids_before long")
    read = _read_shards(folder)
    return rows.repartition(max(len(parts), 1)).mapInArrow(lambda batches: then(read(batches)), schema)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("token_ids")
        ids, offsets = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(offsets).astype(np.int64)),
             pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_checksums(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write all documents to token files, and return each one's place and checksum as read back."""
    spark = documents.sparkSession
    folder = new_work_dir(spark, "tokens")
    write_token_files(spark, documents, tokenizer, folder, end_id=1)
    return read_token_files(spark, folder, then=_checksums,
                            schema="doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in token files written by the environment's word tokenizer."""
    return token_file_checksums(spark.read.parquet(f"{folder}/documents.parquet"),
                                os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
