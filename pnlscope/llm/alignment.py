"""Align the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes, so they fall into groups: the
shortest stretches at whose ends a token of either side ends.  Where both
tokenizers cut alike, the end arrays agree at a fixed shift between the two
token numbers.  ``common_ends`` probes such stretches in blocks of doubling
size and jumps over them; only where they disagree does it step token by
token to the next common end, which gives the new shift.

A token never runs from a visible character into a space, for either
tokenizer.  So texts are cut there, and each distinct piece is encoded and
aligned once, however often and in however many documents it stands.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pnlscope.llm.pieces import distinct_pieces, one_core, ranges
from pnlscope.llm.staging import small_batches, stage
from pnlscope.llm.words import slices, text_bytes
from pnlscope.session import ship_package

KNOWN_PIECES = 1 << 18  # after so many distinct pieces a task forgets their tokens
SLICE = 1 << 19  # bytes of text taken at once
TOKENS_AT_ONCE = 1 << 18
PIECES_AT_ONCE = 128  # encoded in one call

_ALIGNED = "doc_id long, left_ids array<int>, right_ids array<int>, left_sizes array<int>, right_sizes array<int>"


class TokenBytes:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.first = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.first[ids], self.length[ids])]


def _printed_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level(table: bytes) -> tuple[Tokenizer, TokenBytes]:
    """A byte-level tokenizer that takes the strings of special tokens as plain text."""
    encoder = Tokenizer.from_buffer(table)
    encoder.encode_special_tokens = True
    byte_of = _printed_bytes()
    special = {t["id"] for t in json.loads(table)["added_tokens"]}
    names = [encoder.id_to_token(i) for i in range(encoder.get_vocab_size())]
    return encoder, TokenBytes([b"" if i in special else bytes(byte_of[c] for c in name)
                                for i, name in enumerate(names)])


@lru_cache(maxsize=2)
def sentence_pieces(model: bytes) -> tuple[SentencePieceProcessor, TokenBytes]:
    """A sentencepiece model with byte fallback."""
    encoder = SentencePieceProcessor(model_proto=model)
    names = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("the model has tokens with a space after another character")
    return encoder, TokenBytes([bytes([int(name[3:5], 16)]) if encoder.is_byte(i)
                                else name.replace("▁", " ").encode() for i, name in enumerate(names)])


def common_ends(left: list[int], right: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending lists with the same last number where both hold the same number."""
    i, j, size = 0, 0, len(left)
    stretches = []
    while i < size:
        begin, block = (i, j), 1
        while i < size and left[i:i + block] == right[j:j + block]:
            reached = min(block, size - i)
            i, j, block = i + reached, j + reached, 2 * block
        while block > 1:
            block //= 2
            if i < size and left[i:i + block] == right[j:j + block]:
                reached = min(block, size - i)
                i, j = i + reached, j + reached
        stretches.append((*begin, i - begin[0]))
        while i < size and left[i] != right[j]:
            if left[i] < right[j]:
                i += 1
            else:
                j += 1
    a, b, length = (np.array(x, np.int64) for x in zip(*stretches)) if stretches else [np.zeros(0, np.int64)] * 3
    return ranges(a, length), ranges(b, length)


def _starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut: at a space after a visible character that another character follows.

    The second last byte tells characters that may be white space beyond ASCII
    from others; some visible ones are taken for such, which only makes pieces
    longer.
    """
    cut = np.zeros(len(data), bool)
    if len(data) > 2:
        before, last = data[:-2], data[1:-1]
        visible = (last > 0x20) & (last < 0x7F) | (last >= 0x80) & ~np.isin(before, (0xC2, 0x80, 0x81, 0x9A))
        cut[2:] = (data[2:] == 0x20) & visible
    # Not before a space that ends a text, as the second tokenizer would add a space to nothing.
    ends = offsets[1:] - 1
    cut[ends[ends >= 0]] = False
    cut[offsets[:-1]] = True
    return np.flatnonzero(cut)


def encode_pieces(encode: Callable[[str], list[int]], table: TokenBytes, pieces: list[str],
                  at_once: int = PIECES_AT_ONCE) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces end to end and the number of each, 0 for a piece that they don't give back.

    Pieces are encoded several at once, as no token runs from one into the
    next; only a piece with white space at its end has none behind it.  If the
    ids don't give back the bytes, each piece is tried by itself.
    """
    last = np.flatnonzero([p[-1].isspace() or p[-1] == "▁" for p in pieces]) + 1
    bounds = np.unique(np.concatenate([np.arange(0, len(pieces), at_once), last, [len(pieces)]])).astype(np.int64)
    ids, count = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in zip(bounds[:-1], bounds[1:]):
        parts = [p.encode() for p in pieces[a:b]]
        own = np.array(encode("".join(pieces[a:b])), np.int64)
        ends, wanted = np.cumsum(table.length[own]), np.cumsum([len(p) for p in parts])
        upto = np.searchsorted(ends, wanted, side="right")
        if table.join(own).tobytes() == b"".join(parts) and (ends[upto - 1] == wanted).all():
            number = np.diff(upto, prepend=0)
        elif b - a > 1:
            own, number = encode_pieces(encode, table, pieces[a:b], 1)
        else:
            own, number = own[:0], np.zeros(1, np.int64)
        ids.append(own)
        count.append(number)
    return np.concatenate(ids), np.concatenate(count)


class Pieces:
    """The aligned tokens of all distinct pieces of text that a task has met.

    ``ids``, ``token_count`` and ``sizes`` hold one array for each side.
    ``group_count`` is the number of groups of a piece, 0 for one that a
    tokenizer doesn't give back byte for byte.
    """

    def __init__(self, left: tuple, right: tuple):
        self.sides = (left, right)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.sizes = ([np.zeros(0, np.int32)] * 2 for _ in range(2))
        self.token_count, self.group_count = [np.zeros(0, np.int64)] * 2, np.zeros(0, np.int64)

    def numbers(self, pieces: list[str]) -> np.ndarray:
        """The number of each piece, after aligning those not met before."""
        if len(self.number) > KNOWN_PIECES:
            self._forget()
        self._learn([piece for piece in pieces if piece not in self.number])
        return np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces))

    def _learn(self, pieces: list[str]) -> None:
        (left, left_table), (right, right_table) = self.sides
        # Every piece begins with a space, which the second tokenizer adds by itself.
        encoded = [encode_pieces(lambda text: left.encode(text, add_special_tokens=False).ids, left_table, pieces),
                   encode_pieces(lambda text: right.encode(text[1:]), right_table, pieces)]
        whole = (encoded[0][1] > 0) & (encoded[1][1] > 0)
        ids = [ids[np.repeat(whole, count)].astype(np.int32) for ids, count in encoded]
        count = [np.where(whole, count, 0) for _, count in encoded]
        ends = [np.cumsum(table.length[own]) for own, (_, table) in zip(ids, self.sides)]
        at = common_ends(ends[0].tolist(), ends[1].tolist())
        piece = np.repeat(np.arange(len(pieces)), count[0])
        groups = np.bincount(piece[at[0]], minlength=len(pieces))
        join = lambda old, new: [np.concatenate(pair) for pair in zip(old, new)]
        self.ids, self.token_count = join(self.ids, ids), join(self.token_count, count)
        self.sizes = join(self.sizes, [np.diff(a, prepend=-1).astype(np.int32) for a in at])
        self.group_count = np.concatenate([self.group_count, groups])
        self.number.update(zip(pieces, range(len(self.number), len(self.number) + len(pieces))))


def _align(left_table: bytes, right_model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one_core()
        own = Pieces(byte_level(left_table), sentence_pieces(right_model))
        for batch in batches:
            for part in slices(batch, limit=SLICE):
                data, offsets = text_bytes(part.column("text"))
                starts = _starts(data, offsets)
                which, pieces = distinct_pieces(data, starts)
                which = own.numbers(pieces)[which]
                text = np.searchsorted(offsets, starts, side="right") - 1
                lost = np.bincount(text, own.group_count[which] == 0, part.num_rows) > 0
                kept = ~lost[text] & (np.diff(offsets) > 1)[text]
                which, text = which[kept], text[kept]
                columns = [part.column("doc_id")]
                for values, count in [*zip(own.ids, own.token_count), *((s, own.group_count) for s in own.sizes)]:
                    first = np.cumsum(count) - count
                    size = np.bincount(text, count[which], part.num_rows)
                    columns.append(pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum(size)]).astype(np.int32),
                        values[ranges(first[which], count[which])]))
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "left_ids", "right_ids", "left_sizes", "right_sizes"])
        # The worker lives on for later stages, which need the memory.
        pa.default_memory_pool().release_unused()
    return run


def align_tokens(spark: SparkSession, documents: DataFrame, left: str, right: str,
                 then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
                 schema: str = _ALIGNED) -> DataFrame:
    """Both tokenizers' ids of every whole text, and how they group.

    Takes ``doc_id`` and ``text``; other columns are ignored, whatever their
    names.  ``left`` is a byte-level tokenizer file and ``right`` a
    sentencepiece model, both on the driver.  The first encodes the text with
    a space before it, which the second adds by itself.  Returns one row per
    input row, repeated ones too: ``doc_id, left_ids, right_ids, left_sizes,
    right_sizes``, where the sizes are the numbers of tokens in each group.
    Null and empty texts, and texts that either tokenizer changes, have no
    tokens.  ``then`` can turn the batches into others, of ``schema``, before
    they leave the Python worker.
    """
    ship_package(spark)
    with open(left, "rb") as one, open(right, "rb") as other:
        align = _align(one.read(), other.read())
    spaced = F.concat(F.lit(" "), F.coalesce("text", F.lit("")))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), spaced.alias("text")).mapInArrow(
        lambda batches: then(align(batches)), schema)


def _parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Rows with about ``TOKENS_AT_ONCE`` tokens in a column at a time; a longer document stands alone."""
    for batch in batches:
        offsets, start = batch.column(column).offsets.to_numpy(), 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + TOKENS_AT_ONCE, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def _links(batch: pa.RecordBatch) -> np.ndarray:
    """The tokens of each link as one number, with the right id in front."""
    left, right = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("left_last", "right_last"))
    return (right << 32) | left


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links, count = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in _parts(batches, "left_last"):
        own, n = np.unique(_links(batch), return_counts=True)
        links, place = np.unique(np.concatenate([links, own]), return_inverse=True)
        count = np.bincount(place, np.concatenate([count, n]), len(links)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(links & 0xFFFFFFFF), pa.array(links >> 32), pa.array(count)],
                                     ["left_id", "right_id", "n"])


def link_counts(links: DataFrame) -> DataFrame:
    """How often two tokens end together in all texts: ``left_id, right_id, n``.

    ``links`` holds each document's tokens that do, as ``left_last,
    right_last``.  Of two tokens that end together one ends with the other, so
    there are never more such pairs than bytes in both vocabularies.
    """
    return (links.select("left_last", "right_last").mapInArrow(_count_links, "left_id long, right_id long, n long")
            .groupBy("left_id", "right_id").agg(F.sum("n").alias("n")))


def _names(largest: int) -> np.ndarray:
    """Decimal names of all ids as rows of bytes, with a zero byte or more at the end."""
    names = np.array([str(i).encode() for i in range(largest + 1)], f"S{len(str(largest)) + 1}")
    return names.view(np.uint8).reshape(largest + 1, -1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each alignment, and the last two tokens of its groups."""
    names = _names(0)
    for batch in batches:
        largest = max(batch.column(c).flatten().to_numpy().max(initial=0) for c in ("left_ids", "right_ids"))
        if largest >= len(names):
            names = _names(2 * int(largest))
        digits, digests = (names != 0).sum(axis=1), []
        for row in range(batch.num_rows):
            digests.append(_digest([batch.column(c)[row].values.to_numpy() for c in batch.schema.names[1:]],
                                   names, digits))
        last = []
        for side in ("left", "right"):
            sizes = batch.column(f"{side}_sizes")
            ends = np.cumsum(sizes.flatten().to_numpy().astype(np.int64))
            last.append(pa.ListArray.from_arrays(sizes.offsets, batch.column(f"{side}_ids").flatten().take(pa.array(ends - 1))))
        counts = [batch.column(c).value_lengths().cast(pa.int64()) for c in ("left_ids", "right_ids")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(digests, pa.string()), *last],
                                         ["doc_id", "n_a", "n_b", "groups_sha256", "left_last", "right_last"])


def _weigh(links: np.ndarray, count: np.ndarray, best: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, "left_last"):
            number = batch.column("left_last").value_lengths().to_numpy().astype(np.int64)
            groups = np.concatenate([[0], np.cumsum(number)])
            place = np.searchsorted(links, _links(batch))
            sums = [pa.array(np.diff(np.concatenate([[0], np.cumsum(x[place])])[groups])) for x in (best, count)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_a", "n_b")), pa.array(number), pa.array(number), *sums,
                 batch.column("groups_sha256")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
    return run


def _digest(row: list[np.ndarray], names: np.ndarray, digits: np.ndarray) -> str:
    """Hash of the groups as text: ``left,left|right;left|right,right``."""
    ids, sizes = row[:2], [x.astype(np.int64) for x in row[2:]]
    if not len(ids[0]):
        return ""
    ends = [np.cumsum(x) for x in sizes]
    order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    mark = np.full(len(order), ord(","), np.uint8)
    order[np.arange(len(ids[0])) + np.repeat(ends[1] - sizes[1], sizes[0])] = ids[0]
    order[np.arange(len(ids[1])) + np.repeat(ends[0], sizes[1])] = ids[1]
    mark[ends[0] + ends[1] - sizes[1] - 1] = ord("|")
    mark[ends[0] + ends[1] - 1] = ord(";")
    text = names[order]
    text[np.arange(len(order)), digits[order]] = mark
    return hashlib.sha256(text[text != 0][:-1].tobytes()).hexdigest()


def alignment_summary(spark: SparkSession, documents: DataFrame, left: str, right: str) -> DataFrame:
    """Size and digest of each document's alignment, and how usual its links are in all texts.

    Takes the arguments of ``align_tokens`` and returns a row for each of its
    rows.  A link joins the last tokens of a group.  ``n_best`` counts the
    links that are the most frequent of their right token, ``count_sum`` adds
    up the counts of all.  The table of counts is bounded by the vocabularies.
    """
    with small_batches(spark):
        described = stage(spark, align_tokens(spark, documents, left, right, _describe, (
            "doc_id long, n_a long, n_b long, groups_sha256 string, left_last array<int>, right_last array<int>")),
            "links")
        counts = link_counts(described).toArrow()
        left_id, right_id, n = (counts.column(c).to_numpy() for c in ("left_id", "right_id", "n"))
        order = np.lexsort((left_id, right_id))
        left_id, right_id, n = left_id[order], right_id[order], n[order]
        most = np.zeros(int(right_id.max(initial=0)) + 1, np.int64)
        np.maximum.at(most, right_id, n)
        return stage(spark, described.mapInArrow(
            _weigh((right_id << 32) | left_id, n, (n == most[right_id]).astype(np.int64)),
            "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
            "groups_sha256 string"), "alignment")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of every document's tokens by the environment's byte-level and sentencepiece tokenizers."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return alignment_summary(spark, spark.read.parquet(f"{folder}/documents.parquet"),
                             os.path.join(tokenizers, "byte_bpe_50k.json"),
                             os.path.join(tokenizers, "piece_bpe_32k.model"))
