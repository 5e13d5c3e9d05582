"""Periodic runs against a comparison of all words at every distance."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from pnlscope.llm import periodic

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    found = {}
    codes = np.unique(np.array(words, object), return_inverse=True)[1] if words else np.zeros(0)
    for period in range(1, len(words) // 3 + 1):
        step = np.diff(np.concatenate([[0], codes[:-period] == codes[period:], [0]]).astype(int))
        for start, end in zip(np.flatnonzero(step == 1), np.flatnonzero(step == -1)):
            length = int(end - start) + period
            if length >= max(24, 3 * period):
                found.setdefault((int(start), length), period)
    return sorted((*key, period) for key, period in found.items())


@pytest.fixture(scope="module")
def documents():
    """Made-up texts of repeated phrases of many lengths, and odd rows."""
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "a " * 23), (4, "a " * 24), (5, "a " * 5000), (None, "b c " * 20),
            (4, "a " * 24), (4, "é\tß\n" * 30)]
    for i in range(6, 120):
        words = []
        for _ in range(rng.randint(1, 6)):
            phrase = [rng.choice("abab" + "cdefgh" * rng.randint(0, 1)) for _ in range(rng.choice([1, 2, 3, 5, 8, 40, 100]))]
            words += (phrase * 10)[:rng.randint(1, 9) * len(phrase) + rng.randint(0, len(phrase))]
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize("long_text, tile", [(periodic.LONG_TEXT, periodic.TILE), (1, 50)])
def test_runs_equal_a_plain_search(spark, documents, monkeypatch, long_text, tile):
    monkeypatch.setattr(periodic, "TILE", tile)
    docs = spark.createDataFrame([(*r, 1, "x") for r in documents], "doc_id long, text string, runs int, period string")
    collapsed = periodic.collapse_periodic_runs(spark, docs, long_text)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts, digests = [], []
    for doc, text in documents:
        words = WORDS.findall(text or "")
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        texts.append((doc, len(words), tuple(runs), kept))
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else None
        digests.append((doc, len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
                        sha("".join(f"{a},{b},{c}\n" for a, b, c in runs)), sha(kept)))
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.text) for r in collapsed.collect()) == Counter(texts)
    assert Counter(map(tuple, periodic.run_digest(collapsed).collect())) == Counter(digests)


def test_tiles_hold_every_run_or_overlap_in_it():
    for count in (1, 100, 70_000, 1_000_000):
        covered = [t for t in periodic.tiles(count)]
        assert all(begin < end <= count for begin, end, _, _ in covered)
        assert {end for _, end, _, _ in covered} >= ({count} if count >= 3 else set())


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert periodic.run_digest(periodic.collapse_periodic_runs(spark, empty)).count() == 0
