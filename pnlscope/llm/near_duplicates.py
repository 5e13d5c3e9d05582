"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two steps lead from texts to links.

*Blocks.*  A set is dealt into parts by the hash of its shingles.  Two sets
that reach the threshold differ in so few shingles that, with more parts than
differences, at least one part is equal in both.  Documents that share a part
are grouped; a link never leaves its group.  Shingles that unusually many
documents hold would tie unrelated documents together, so parts leave them out
unless too little of a document is left.  A part of very few shingles proves
little; documents that share only such parts are compared by a small profile
first.  A profile counts a set's shingles by hash, and two profiles never
differ by more than the sets do, so this loses no link.

*Search.*  Within a group each document is a query on the inverted lists of
its shingles: which documents occur on at least ``T`` of them?  The shorter
lists are merged and counted; for the documents that can still reach ``T`` the
longest lists are probed by binary search instead of being read (DivideSkip).

How it scales: parts travel as packed columns to buckets of bounded size,
copies of one set count once, and a group larger than a task should hold is
cut into pieces of which every pair meets somewhere.  Only links that join two
components are returned, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlscope.llm.components import connected_components
from pnlscope.llm.staging import stage
from pnlscope.llm.words import LOWER, mix, slices, split_words
from pnlscope.session import ship_package

BUCKET_BYTES = 24 << 20  # text per bucket of parts
SEARCH_SHINGLES = 1 << 20  # shingles that one search holds
CLASS_RATIO = 1.5
CELL_BITS = 18  # shingles are counted in 2**CELL_BITS cells
COMMON = 3  # times the mean of all cells from which a cell's shingles are common

WEAK = 3  # shingles up to which a shared part needs the profiles' consent
PROFILE = 256

_PARTS = "bucket int, ids binary, parts binary, known binary"


def shingle_sets(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes end to end, and where each set starts.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    words = split_words(text, LOWER)
    row = words.text_of_word()
    codes, at = words.windows(size)
    rows = row[at]
    for short in range(1, size):
        own, at = words.windows(short)
        whole = words.count[row[at]] == short
        codes = np.concatenate([codes, mix(own[whole] + np.uint64(short))])
        rows = np.concatenate([rows, row[at[whole]]])
    order = np.lexsort((codes, rows))
    codes, rows = codes[order], rows[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])
    return codes[new], np.searchsorted(rows[new], np.arange(len(text) + 1))


def _fingerprints(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two order-free hashes of each set."""
    out = []
    for salt in (1, 2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes ^ np.uint64(salt)))])
        out.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
    return out[0], out[1]


def _profiles(codes: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Each set's number of shingles by their lowest byte, at most 255 of each."""
    cell = np.repeat(np.arange(len(first) - 1), np.diff(first)) * PROFILE + (codes & np.uint64(255)).astype(np.int64)
    counts = np.bincount(cell, minlength=(len(first) - 1) * PROFILE)
    return [row.tobytes() for row in np.minimum(counts, 255).astype(np.uint8).reshape(-1, PROFILE)]


def _measure(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                codes, first = shingle_sets(piece.column("text"), size)
                left, right = _fingerprints(codes, first)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("text_hash"), pa.array(np.diff(first)), pa.array(left),
                     pa.array(right), pa.array(_profiles(codes, first), pa.binary())],
                    ["doc_id", "text_hash", "n_shingles", "left", "right", "profile"])
    return run


def _count_cells(size: int):
    """How many documents of a task hold the shingles of each cell: one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for piece in slices(batch):
                codes, _ = shingle_sets(piece.column("text"), size)
                total += np.bincount(_cell(codes), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64()))], ["counts"])
    return run


def _cell(codes: np.ndarray) -> np.ndarray:
    return (mix(codes) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def common_cells(docs: DataFrame, size: int) -> np.ndarray:
    """Which cells hold far more than their share of all documents' shingles; its size is fixed."""
    rows = (docs.mapInArrow(_count_cells(size), "counts array<long>")
            .select(F.posexplode("counts").alias("cell", "n")).groupBy("cell").agg(F.sum("n").alias("n"))
            .toArrow())
    counts = np.zeros(1 << CELL_BITS)
    counts[rows.column("cell").to_numpy()] = rows.column("n").to_numpy()
    return counts > COMMON * np.maximum(counts.mean(), 1)


def most_different(smaller: np.ndarray, percent: int) -> np.ndarray:
    """Most shingles that are in one of two linked sets only, from the smaller set's size."""
    larger = smaller * 100 // percent
    return (smaller + larger) * (100 - percent) // (100 + percent)


def size_classes(longest: int) -> np.ndarray:
    """Lowest set size of each class, up to a class above ``longest``."""
    lows = [1]
    while lows[-1] <= longest:
        lows.append(max(lows[-1] + 1, int(lows[-1] * CLASS_RATIO)))
    return np.array(lows)


def set_parts(codes: np.ndarray, first: np.ndarray, percent: int,
              common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of every set, and the set each belongs to.

    The lowest bit of a hash tells whether the part has more than ``WEAK``
    shingles.

    Sets of one size class are dealt into equally many parts.  A set also uses
    the parts of the class below if a linked smaller set may lie there.  There
    are a few more parts than differences.  Empty parts equal each other in
    unrelated sets and are left out; two linked sets can depend on them only if
    both have more empty parts than that surplus.  Such sets are dealt a second
    time with their ``common`` shingles, and if that is not enough they use
    their empty parts.
    """
    size = np.diff(first)
    lows = size_classes(int(size.max(initial=1)))
    own = np.searchsorted(lows, size, side="right") - 1
    lowest = np.searchsorted(lows, -(-size * percent // 100), side="right") - 1
    hashes, sets = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for step in range(int((own - lowest).max(initial=0)) + 1):
        use = np.flatnonzero((own - step >= lowest) & (size > 0))
        use = use[most_different(lows[own[use] - step + 1] - 1, percent) > 0]
        for rare in ([True, False] if common is not None else [False]):
            if not len(use):
                break
            group = own[use] - step
            differ = most_different(lows[group + 1] - 1, percent)
            parts = differ + 2 + differ // 32
            count = size[use]
            place = np.repeat(first[use] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            begin_of_set = np.cumsum(parts) - parts
            value, room, begin = codes[place], np.repeat(parts, count), np.repeat(begin_of_set, count)
            if rare:
                kept = ~common[_cell(value)]
                value, room, begin = value[kept], room[kept], begin[kept]
            slot = begin + (((value >> np.uint64(32)) * room.astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            total = np.zeros(int(parts.sum()), np.uint64)
            held = np.bincount(slot, minlength=len(total))
            filled = held > 0
            if len(slot):
                begin = np.flatnonzero(np.diff(slot, prepend=-1))
                total[slot[begin]] = np.add.reduceat(mix(value), begin)
            lacking = np.add.reduceat(~filled, begin_of_set, dtype=np.int64) >= parts - differ
            keep = filled if rare else filled | np.repeat(lacking, parts)
            part = (np.arange(len(total)) - np.repeat(begin_of_set, parts)).astype(np.uint64)
            label = (part * np.uint64(256) + np.repeat(group, parts).astype(np.uint64)) * np.uint64(2)
            code = mix(total ^ mix(label + np.uint64(1 + rare))) & ~np.uint64(1)
            hashes.append((code | (held > WEAK).astype(np.uint64))[keep])
            sets.append(np.repeat(use, parts)[keep])
            use = use[lacking]
    return np.concatenate(hashes), np.concatenate(sets)


def _deal_parts(size: int, percent: int, buckets: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.filter(pa.compute.is_valid(batch.column("doc_id")))):
                ids = piece.column("doc_id").to_numpy()
                order = np.argsort(ids, kind="stable")
                piece, ids = piece.take(pa.array(order)), ids[order]
                codes, first = shingle_sets(piece.column("text"), size)
                left, right = _fingerprints(codes, first)
                _, once = np.unique(np.stack([left, right], 1), axis=0, return_index=True)
                parts, sets = set_parts(codes, first, percent, common)
                chosen = np.zeros(len(ids), bool)
                chosen[once] = True
                parts, sets = parts[chosen[sets]], sets[chosen[sets]]
                # Equal strong parts within the slice are linked here; one of them travels on.
                order = np.lexsort((sets, parts))
                parts, sets = parts[order], sets[order]
                new = np.ones(len(parts), bool)
                new[1:] = (parts[1:] != parts[:-1]) | (parts[1:] & np.uint64(1) == 0)
                hub = sets[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(parts) else sets
                known = np.unique(np.stack([ids[hub[~new]], ids[sets[~new]]], 1), axis=0)
                parts, sets = parts[new], sets[new]
                bucket = ((parts >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                order = np.lexsort((sets, bucket))
                bucket, parts, sets = bucket[order], parts[order], sets[order]
                cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
                rows = [(int(bucket[a]), _planes(ids[sets[a:b]]), parts[a:b].tobytes(), b"")
                        for a, b in zip(cuts[:-1], cuts[1:])]
                if len(known):
                    rows.append((int(left[0]) % buckets, b"", b"", known.tobytes()))
                if rows:
                    columns = list(zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                        ["bucket", "ids", "parts", "known"])
    return run


def _planes(ids: np.ndarray) -> bytes:
    """Sorted ids as differences, byte plane by byte plane, which compress well."""
    return np.diff(ids, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _ids(planes: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T)
                     .view(np.int64).ravel())


def _stars(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct nodes of the pairs, and the smallest node that each can reach."""
    nodes, flat = np.unique(pairs, return_inverse=True)
    flat, label = flat.reshape(-1, 2), np.arange(len(nodes))
    while True:
        low = np.minimum(label[flat[:, 0]], label[flat[:, 1]])
        after = label.copy()
        for side in (0, 1):
            np.minimum.at(after, flat[:, side], low)
            np.minimum.at(after, label[flat[:, side]], low)
        after = after[after]
        if np.array_equal(after, label):
            return nodes, nodes[label]
        label = after


def _meet_parts(table: pa.Table) -> pa.Table:
    """Edges between documents that share strong parts, and who shares a weak part.

    A row is an edge ``a, b``, or, if ``weak``, document ``b`` of the weak part
    ``a``.  Weak parts whose documents are connected already are left out.
    """
    rows = table.to_pylist()
    ids = np.concatenate([_ids(r["ids"]) for r in rows])
    parts = np.concatenate([np.frombuffer(r["parts"], np.uint64) for r in rows])
    known = np.concatenate([np.frombuffer(r["known"], np.int64).reshape(-1, 2) for r in rows])
    order = np.lexsort((ids, parts))
    parts, ids = parts[order], ids[order]
    begin = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])) if len(parts) else order
    count = np.diff(begin, append=len(parts))
    hub = np.repeat(ids[begin], count)
    strong = parts & np.uint64(1) == 1
    apart = strong & (ids != hub)
    nodes, root = _stars(np.concatenate([np.stack([hub[apart], ids[apart]], 1), known]))
    moved = nodes != root
    place = np.minimum(np.searchsorted(nodes, ids), max(len(nodes) - 1, 0))
    own = np.where(nodes[place] == ids, root[place], ids) if len(nodes) else ids
    several = (np.minimum.reduceat(own, begin) != np.maximum.reduceat(own, begin)) if len(begin) else begin > 0
    weak = ~strong & np.repeat(several, count)
    return pa.table({"a": np.concatenate([nodes[moved], parts[weak].view(np.int64)]),
                     "b": np.concatenate([root[moved], ids[weak]]),
                     "weak": np.repeat([False, True], [moved.sum(), weak.sum()])})


def _compare_profiles(percent: int):
    """Edges between documents of a weak part whose profiles allow a link."""
    def run(table: pa.Table) -> pa.Table:
        part, ids, size = (table.column(c).to_numpy() for c in ("part", "id", "n_shingles"))
        order = np.lexsort((size, part))
        part, ids, size = part[order], ids[order], size[order]
        profile = np.frombuffer(b"".join(table.column("profile").to_pylist()), np.uint8)
        profile = profile.reshape(-1, PROFILE)[order]
        last = np.searchsorted(part, part, side="right")
        pairs = [np.zeros((0, 2), np.int64)]
        for i in range(len(part)):
            # Linked sets are of similar size, so only the next larger ones come into question.
            end = i + 1 + int(np.searchsorted(size[i + 1:last[i]], size[i] * 100 // percent, side="right"))
            if end == i + 1:
                continue
            apart = np.abs(profile[i + 1:end].astype(np.int16) - profile[i]).sum(axis=1, dtype=np.int64)
            near = apart <= (size[i] + size[i + 1:end]) * (100 - percent) // (100 + percent)
            others = ids[i + 1:end][near]
            pairs.append(np.stack([np.full(len(others), ids[i]), others], 1))
        nodes, root = _stars(np.concatenate(pairs))
        return pa.table({"a": nodes[nodes != root], "b": root[nodes != root]})
    return run


class _Forest:
    """Disjoint sets of the documents of one search."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = self.up[self.up[x]]
            x = self.up[x]
        return x


def overlap_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets that reach the similarity, without those inside a found component.

    ``sets`` hold sorted hashes.  For each set the search covers the sets
    before it.  Sets already in the query's component are not probed.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    tokens, token = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
    lists = owner[np.argsort(token, kind="stable")]
    length = np.bincount(token, minlength=len(tokens))
    begin = np.cumsum(length) - length
    first = np.cumsum(size) - size
    forest, links = _Forest(len(sets)), []
    for query in range(len(sets)):
        own = token[first[query]:first[query] + size[query]]
        own = own[length[own] > 1]
        need = -(-int(size[query]) * percent // 100)
        if len(own) < max(need, 1):
            continue
        own = own[np.argsort(length[own], kind="stable")]
        skipped = int(need / (0.1 * np.log2(length[own[-1]]) + 1))
        skipped = max(0, min(skipped, need - 1))
        short, long = own[:len(own) - skipped], own[len(own) - skipped:]
        merged = np.concatenate([lists[begin[t]:begin[t] + length[t]] for t in short])
        seen = np.bincount(merged[merged < query], minlength=1)
        found = np.flatnonzero(seen >= need - skipped)
        found = found[np.argsort(-seen[found], kind="stable")]
        values = np.sort(long)
        for other in found:
            at_least = -(-percent * int(size[query] + size[other]) // (100 + percent))
            if seen[other] + skipped < at_least or forest.root(query) == forest.root(other):
                continue
            theirs = token[first[other]:first[other] + size[other]]
            place = np.minimum(np.searchsorted(theirs, values), len(theirs) - 1)
            if seen[other] + np.count_nonzero(theirs[place] == values) >= at_least:
                forest.up[forest.root(query)] = forest.root(other)
                links.append((query, int(other)))
    return links


def _search(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, sets = [], []
        for batch in table.select(["doc_id", "text"]).to_batches():
            for piece in slices(batch):
                codes, first = shingle_sets(piece.column("text"), size)
                sets += [codes[a:b] for a, b in zip(first[:-1], first[1:])]
                ids += piece.column("doc_id").to_pylist()
        links = overlap_links(sets, percent)
        return pa.table({"a": pa.array([ids[x] for x, _ in links], pa.int64()),
                         "b": pa.array([ids[y] for _, y in links], pa.int64())})
    return run


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, size: int = 5,
                          percent: int = 80) -> DataFrame:
    """The group of near duplicates of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored, whatever their
    names.  A document's set holds the distinct shingles of ``size`` words,
    with A to Z lower-cased.  Two documents are linked when 100 times their
    common shingles is at least ``percent`` times all their shingles.  Returns
    one row per input row: ``doc_id, n_shingles, component_id``, the smallest
    ``doc_id`` that can be reached over links, and ``text_hash`` (xxhash64).  Null and empty texts have an
    empty set and link with nothing, a row with a null ``doc_id`` takes no
    part and gets a null group, and of rows that repeat a ``doc_id`` each is
    judged by its own text.
    """
    ship_package(spark)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = stage(spark, docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _measure(size), "doc_id long, text_hash long, n_shingles long, left long, right long, profile binary"), "sets")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1
    common = common_cells(docs, size)
    shared = stage(spark, docs.mapInArrow(_deal_parts(size, percent, buckets, common), _PARTS)
                   .groupBy("bucket").applyInArrow(_meet_parts, "a long, b long, weak boolean"), "parts")
    profiles = (measured.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").alias("id"), "n_shingles", "profile"))
    allowed = (shared.filter("weak").select(F.col("a").alias("part"), F.col("b").alias("id"))
               .join(profiles, "id").withColumn("bucket", F.pmod(F.xxhash64("part"), F.lit(4 * buckets)))
               .groupBy("bucket").applyInArrow(_compare_profiles(percent), "a long, b long"))
    blocks = connected_components(spark, shared.filter("NOT weak").select("a", "b").unionByName(allowed))

    filled = measured.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = filled.groupBy("left", "right", "n_shingles").agg(F.min("doc_id").alias("first"))
    members = first.join(blocks, first["first"] == blocks["id"]).select("id", "root", "n_shingles")
    blocks = (members.groupBy("root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("held"))
              .filter("n > 1").withColumn("pieces", F.ceil(F.col("held") / SEARCH_SHINGLES)))
    searches = int((blocks.agg(F.sum("held")).first()[0] or 0) // SEARCH_SHINGLES) + 1
    piece = F.pmod(F.xxhash64("id"), F.col("pieces"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))
    jobs = (members.join(blocks.select("root", "pieces"), "root")
            .select("id", "root", "pieces", piece.alias("piece"), other.alias("other"))
            .select("id", F.when(F.col("pieces") == 1, F.pmod(F.xxhash64("root"), F.lit(searches)))
                    .otherwise(F.xxhash64("root", F.least("piece", "other"), F.greatest("piece", "other")))
                    .alias("search")))
    links = (docs.join(jobs, docs["doc_id"] == jobs["id"]).select("search", "doc_id", "text")
             .groupBy("search").applyInArrow(_search(size, percent), "a long, b long"))
    groups = connected_components(spark, links)
    return (measured.join(first, ["left", "right", "n_shingles"], "left")
            .join(groups, F.col("first") == groups["id"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "first", "doc_id"))
                    .alias("component_id"), "text_hash"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return near_duplicate_groups(spark, spark.read.parquet(f"{folder}/documents.parquet"), 3, 90)
