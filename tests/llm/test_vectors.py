"""Vector searches against a full comparison."""

from __future__ import annotations

import numpy as np

from pnlscope.llm import vector_index, vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def table(spark, n=700, seed=3):
    """Made-up vectors with ties, and odd rows that take no part."""
    data = np.random.default_rng(seed).normal(size=(n, 8)).astype(np.float32)
    data[50:90] = data[0]
    odd = [(-1, None, "x"), (-20, [], "x"), (-40, [1.0, None], "x"), (-60, [float("nan")] * 8, "x"),
           (None, [1.0] * 8, "x"), (-80, [float("inf")] * 8, "x")]
    rows = [(i, row.tolist(), "x") for i, row in enumerate(data)]
    return data.astype(float), spark.createDataFrame(rows + rows[:5] + odd, SCHEMA)


def best(data, query, k=20):
    scores = np.einsum("qd,cd->qc", data[query:query + 1], data)[0]
    order = [i for i in np.lexsort((np.arange(len(data)), -scores)) if i != query]
    return [(int(i), scores[i]) for i in order[:k]]


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_exact_search_equals_full_comparison(spark):
    data, df = table(spark)
    usable = vectors.usable_vectors(df)
    got = found(vectors.search_inner_products(spark, usable.filter("vec_id % 20 = 0"), usable, 20, True))
    whole = np.floor(64 * data)
    assert got == {q: best(whole, q) for q in range(0, 700, 20)}


def test_index_recall(spark):
    data, df = table(spark, 3000)
    usable = vectors.usable_vectors(df)
    got = found(vector_index.nearest_neighbours(spark, usable.filter("vec_id % 20 = 0"), usable, 20))
    share = [len({i for i, _ in got[q]} & {i for i, _ in best(data, q)}) / 20 for q in range(0, 3000, 20)]
    assert np.mean(share) >= 0.9


def test_few_or_no_vectors(spark):
    for rows, n in (([], 0), ([(0, [1.0, 0.0], "x")], 0), ([(0, [1.0, 0.0], "x"), (1, [1.0, 1.0], "x")], 1)):
        usable = vectors.usable_vectors(spark.createDataFrame(rows, SCHEMA))
        queries = usable.filter("vec_id % 20 = 0")
        assert vectors.search_inner_products(spark, queries, usable, 20, True).count() == n
        assert vector_index.nearest_neighbours(spark, queries, usable, 20).count() == n


def test_rare_lengths_are_searched_exactly(spark):
    data, df = table(spark, 3000)
    short = np.random.default_rng(1).normal(size=(60, 2)).astype(np.float32)
    more = spark.createDataFrame([(10_000 + i, row.tolist(), "x") for i, row in enumerate(short)], SCHEMA)
    usable = vectors.usable_vectors(df.unionByName(more))
    got = found(vector_index.nearest_neighbours(spark, usable.filter("vec_id % 20 = 0"), usable, 20))
    assert len(got) == 153 and all(len(rows) == 20 for rows in got.values())
    for query in (0, 20, 40):
        assert got[10_000 + query] == [(10_000 + i, score) for i, score in best(short.astype(float), query)]


def test_visits_go_on_until_enough_vectors_are_found():
    tree = vector_index.Tree(np.random.default_rng(2).normal(size=(1000, 4)))
    held = np.zeros(tree.leaves, np.int64)
    order = list(tree.walk(np.ones(4)))
    held[order[5]] = 30
    assert vector_index.leaves_to_visit(tree, np.ones(4), 2, held, 20) == order[:6]
