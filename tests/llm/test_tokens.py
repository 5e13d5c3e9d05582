"""Token files and alignments against plain versions."""

from __future__ import annotations

import hashlib
import json
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pnlscope.llm import alignment, staging, token_files

SCHEMA = "doc_id long, text string, ids string, start int"
# Made-up texts with odd white space, special strings and characters that tokenizers change.
ODD = [None, "", " ", "  ", "a ", "a  b   ", " a", "x▁y z", "　   b  c", "…  ﬁ é 你好 мир мир İ Σ", "\n\n a\t b  \n",
       "<|endoftext|> <s> </s> a<|startoftext|>b<0x0A>", " " * 20_000, "a " * 1000, "\x1c \x1d  x\x00y z", "e ́e"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def documents(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").limit(300).collect()
    return [tuple(r) for r in rows] + [(-5 - i, t) for i, t in enumerate(ODD)] + [(None, "no id"), (-5, None), (4, "again")]


@given(st.lists(st.integers(0, 1 << 40), max_size=900), st.data())
@settings(max_examples=60, deadline=None)
def test_elias_fano_gives_back_any_range(values, data):
    values = np.sort(np.array(values, np.uint64))
    coded = token_files.EliasFano.encode(values)
    begin = data.draw(st.integers(0, len(values)))
    end = data.draw(st.integers(begin, len(values)))
    assert coded.select(begin, end).tolist() == values[begin:end].tolist()


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 1000, 100_000))
    assert sum(map(len, token_files.EliasFano.encode(ends).parts())) * 8 < 12 * len(ends)


def test_token_files_give_back_all_ids(spark, odd, tmp_path):
    rows, encoder = documents(spark, odd), Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    token_files.write_token_files(spark, frame(spark, rows), tokenizer("word_bpe_49k.json"), f"{tmp_path}/out", 1)
    got = sorted(token_files.read_token_files(spark, f"{tmp_path}/out", 50).collect(), key=lambda r: r.start)
    want = [(doc, tuple(encoder.encode(text or "", add_special_tokens=False).ids) + (1,)) for doc, text in rows]
    assert Counter((r.doc_id, tuple(r.token_ids)) for r in got) == Counter(want)
    assert [r.start for r in got] == np.cumsum([0, *(len(r.token_ids) for r in got)])[:-1].tolist()
    order = [(r.doc_id is not None, r.doc_id or 0) for r in got]
    assert order == sorted(order)
    with open(f"{tmp_path}/out/index.json") as file:
        assert json.load(file)["documents"] == len(rows)


def test_known_words_take_little_memory(monkeypatch):
    one = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    encoder = token_files.WordEncoder(one)
    texts = [" ".join(f"w{i * 7919 % 20011}x" for i in range(k, k + 5000)) for k in range(0, 20000, 2500)]
    expected = [one.encode(text, add_special_tokens=False).ids for text in texts]
    tracemalloc.start()
    try:
        got = [encoder.encode(pa.array([text]))[0].tolist() == ids for text, ids in zip(texts, expected)]
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert all(got) and held + encoder.words.nbytes < 100 * len(encoder.words)
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 6000)  # words are forgotten and learned again
    encoder = token_files.WordEncoder(one)
    assert [encoder.encode(pa.array([text]))[0].tolist() for text in texts] == expected


def test_token_files_of_an_empty_table(spark, tmp_path):
    token_files.write_token_files(spark, frame(spark, []), tokenizer("word_bpe_49k.json"), f"{tmp_path}/out", 1)
    assert token_files.read_token_files(spark, f"{tmp_path}/out").count() == 0
    with pytest.raises(ValueError):
        token_files.write_token_files(spark, frame(spark, []), tokenizer("byte_bpe_50k.json"), f"{tmp_path}/no", 1)


def test_token_files_take_little_text_at_once(spark, tmp_path, monkeypatch):
    def sizes(*_):
        def run(batches):
            for number, batch in enumerate(batches):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([number], pa.int32()),
                     pa.array(["none"]), pa.array([batch.num_rows]), pa.array([batch.nbytes])],
                    ["part", "number", "file", "documents", "ids"])
        return run

    monkeypatch.setattr(token_files, "_write_shards", sizes)
    texts = spark.range(60).selectExpr("7 AS doc_id", "repeat('word ', 200000) AS text")
    token_files.write_token_files(spark, texts, tokenizer("word_bpe_49k.json"), f"{tmp_path}/out", 1)
    with open(f"{tmp_path}/out/index.json") as file:
        shards = json.load(file)["shards"]
    assert sum(s["documents"] for s in shards) == 60
    assert max(s["ids"] for s in shards) < staging.BATCH_BYTES + 2_000_000


def test_common_ends_equal_an_intersection():
    rng = random.Random(3)
    for _ in range(500):
        size = rng.randint(1, 60)
        left, right = (sorted({size, *rng.sample(range(1, size + 1), rng.randint(0, size))}) for _ in range(2))
        a, b = alignment.common_ends(left, right)
        both = sorted(set(left) & set(right))
        assert [left[i] for i in a] == both == [right[i] for i in b]


def plain_alignment(rows):
    """Groups and links of each row, over whole texts and with sets of ends."""
    left = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    byte_of = alignment._printed_bytes()
    out = []
    for doc, text in rows:
        ids = [left.encode(f" {text}", add_special_tokens=False).ids, right.encode(text)] if text else [[], []]
        tokens = [[bytes(byte_of[c] for c in left.id_to_token(i)) for i in ids[0]],
                  [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i)
                   else right.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        groups, links = [], []
        if text and all(b"".join(t) == f" {text}".encode() for t in tokens):
            ends = [np.cumsum([len(t) for t in side]) for side in tokens]
            at = [np.searchsorted(e, np.intersect1d(*ends)) + 1 for e in ends]
            parts = [np.split(np.array(i), a[:-1]) for i, a in zip(ids, at)]
            groups = ["|".join(",".join(map(str, p)) for p in pair) for pair in zip(*parts)]
            links = [(a[-1], b[-1]) for a, b in zip(*parts)]
        out.append((doc, *((len(ids[0]), len(ids[1])) if groups else (0, 0)), groups, links))
    return out


def test_alignment_equals_a_plain_one(spark, odd):
    rows = documents(spark, odd)
    arguments = spark, frame(spark, rows), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    plain = plain_alignment(rows)
    count = Counter(link for *_, links in plain for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    want = [(doc, a, b, len(groups), len(groups), sum(count[x] == most[x[1]] for x in links),
             sum(count[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for doc, a, b, groups, links in plain]
    assert Counter(map(tuple, alignment.alignment_summary(*arguments).collect())) == Counter(want)
    sizes = [(r.doc_id, len(r.left_ids), len(r.right_ids), len(r.left_sizes), sum(r.right_sizes))
             for r in alignment.align_tokens(*arguments).collect()]
    assert Counter(sizes) == Counter((doc, a, b, len(groups), b) for doc, a, b, groups, _ in plain)


def test_alignment_of_an_empty_table(spark):
    assert alignment.alignment_summary(spark, frame(spark, []), tokenizer("byte_bpe_50k.json"),
                                       tokenizer("piece_bpe_32k.model")).count() == 0
