"""Text operators against plain versions on small made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pnlscope.llm import byte_pairs, language, line_runs, mixing, near_duplicates, quality, repeats, secrets

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, id string, key int, found double"


@pytest.fixture(scope="module")
def documents():
    """Made-up texts: copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 5)))
    base = [[word() for _ in range(rng.randint(20, 300))] for _ in range(25)]
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n\t ", "one", "one two", "ONE two", "x" * 3000, "a " * 400, "\n\n\n"]
    for own in base:
        texts.append(" ".join(own))
        for edits in (0, 1, 2, 8):
            copy = list(own)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append("".join(w + rng.choice("   \n") for w in copy))
        texts.append(" ".join(own[:5] + passage + own[5:]))
    return list(enumerate(texts))


def frame(spark, documents):
    """The documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", "x", 1, 0.5) for i, t in documents], SCHEMA)


def test_repeated_passages_equal_a_plain_search(spark, documents):
    rows = {r.doc_id: r for r in repeats.remove_repeated_passages(spark, frame(spark, documents)).collect()}
    first = {}
    for doc, text in documents:
        words = WORDS.findall(text or "")
        gone = set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i:i + 13]), doc) < doc:
                gone.update(range(i, i + 13))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (rows[doc].n_words, rows[doc].n_removed, rows[doc].kept_text) == (len(words), len(gone), kept)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicate_groups_equal_all_pairs(spark, documents, size, percent):
    sets = {}
    for doc, text in documents:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = ({tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
                     or ({tuple(words)} if words else set()))
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = near_duplicates.near_duplicate_groups(spark, frame(spark, documents), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        d: (len(sets[d]), group[d]) for d in sets}


@pytest.mark.parametrize("shortest", [1, 2, 3, 5])
def test_repeated_line_runs_equal_a_plain_search(spark, documents, shortest):
    found = line_runs.remove_repeated_runs(spark, frame(spark, documents), shortest)
    rows = {r.input.doc_id: r for r in found.collect()}
    seen = set()
    for doc, text in documents:
        lines = text.split("\n") if text is not None else []
        full = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        runs = [full[i:i + shortest] for i in range(len(full) - shortest + 1)]
        if shortest > 1:
            runs += [[i] for i in full if len(lines[i].split()) >= line_runs.LONG_LINE]
        for places in runs:
            run = tuple(lines[j] for j in places)
            if run in seen:
                gone.update(places)
            seen.add(run)
        kept = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
        assert (rows[doc].text, rows[doc].n_lines, rows[doc].n_removed) == (kept, len(lines), len(gone))


def test_long_lines_go_alone_and_short_ones_stay(spark):
    notice = "This notice stands below every page of the site."
    unspaced = "本网站的所有内容均受版权保护未经许可不得以任何方式转载或者使用"
    texts = [f"Hello!\none\n{notice}\n{unspaced}", f"Hello!\ntwo\n  \n{notice}\nthree", notice, "Hello!",
             f"four\n{unspaced}\n谢谢", "        five\n谢谢", "        five\nsix"]
    found = line_runs.remove_repeated_runs(spark, frame(spark, list(enumerate(texts))))
    assert [r.text for r in found.orderBy("input.doc_id").collect()] == [
        texts[0], "Hello!\ntwo\n  \nthree", "", "Hello!", "four\n谢谢", texts[5], texts[6]]


def test_tokens_of_chunks_equal_those_of_whole_texts():
    with open(byte_pairs.default_ranks(), "rb") as file:
        ranks = file.read()
    encoder, rng = byte_pairs._encoder(ranks), random.Random(2)
    parts = ["a", "b'll", " ", "  ", "\n\n", "'s", "12", "…", "é", "ß ", " x", "\t", "''t"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 300)))
        ids = byte_pairs.stitch([byte_pairs.encode_chunk(encoder, *c) for c in byte_pairs.cut(text, 20, 6)])
        assert ids.tolist() == encoder.encode_ordinary(text)
        assert byte_pairs.decode_bytes(ranks, ids) == text.encode()


def test_tokens_decode_to_the_texts(spark, documents):
    more = documents + [(900, "long text " * 20_000), (901, "<|endoftext|>")]
    tokens = byte_pairs.encode(spark, frame(spark, more))
    texts = {r.doc_id: bytes(r.data).decode() for r in byte_pairs.decode(spark, tokens).collect()}
    assert texts == {doc: text or "" for doc, text in more}


def test_long_runs_of_white_space_and_letters(spark):
    # Made-up texts; the plain encoder can't take the long runs of spaces.
    control = "\n".join("\x1c\x1d\x1e\x1f"[i % 4] for i in range(40_000))
    texts = [control, "a" * 1_000_000, " " * 1_000_000, "x" + " " * 1_000_000 + "y z", "x" + "\n" * 100_000]
    rows = {r.doc_id: np.array(r.token_ids) for r in byte_pairs.encode(
        spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    with open(byte_pairs.default_ranks(), "rb") as file:
        ranks = file.read()
    plain = byte_pairs._encoder(ranks)._texts
    assert rows[0].tolist() == plain.encode_ordinary(control)
    assert rows[4].tolist() == plain.encode_ordinary(texts[4])
    assert [byte_pairs.decode_bytes(ranks, rows[i]).decode() for i in range(5)] == texts
    # A shorter run that both can take is cut alike.
    run = "x" + " " * 20_000 + "y" + "\t" * 12_000
    assert byte_pairs._encoder(ranks).encode_ordinary(run) == plain.encode_ordinary(run)


def test_token_digest(spark, odd):
    with open(byte_pairs.default_ranks(), "rb") as file:
        plain = byte_pairs._encoder(file.read())._texts
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        ids = plain.encode_ordinary(r.text or "")
        want.append((r.doc_id, len(ids), sha(" ".join(map(str, ids)).encode()), sha((r.text or "").encode())))
    assert Counter(map(tuple, byte_pairs.token_digest(spark, odd).collect())) == Counter(want)


def test_languages_are_found_and_mixtures_split(spark):
    # Made-up languages that use different letters.
    rng = random.Random(1)
    write = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    train = spark.createDataFrame([(write("abcd", 80), "x") for _ in range(20)]
                                  + [(write("efgh", 80), "y") for _ in range(20)] + [(None, "z")],
                                  "text string, lang string")
    model = language.fit_languages(spark, train)
    texts = [write("abcd", 30), write("efgh", 3), write("abcd", 60) + " " + write("efgh", 30), None, "", "12 !?"]
    rows = language.identify_languages(spark, spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"), model).collect()
    rows = {r.input.doc_id: r for r in rows}
    assert [rows[i].lang_pred for i in range(6)] == ["x", "y", "x", "und", "und", "und"]
    assert set(rows[0].languages) == {"x"} and abs(rows[2].languages["y"] - 1 / 3) < 0.05


def test_texts_in_unlearned_languages_are_dropped(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    foreign = ["Это предложение написано на русском языке, которого здесь никто не знает. " * 3,
               "Tämä lause on kirjoitettu suomeksi, eikä kukaan täällä osaa sitä kieltä. " * 5]
    more = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(foreign)], "doc_id long, text string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(more, allowMissingColumns=True), medium)
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in lettered.collect())


def test_only_copies_go_when_ids_repeat(spark):
    # Made-up rows: 7 names a near copy of 1 and a text of its own; 9 stands twice.
    text = lambda start: " ".join(f"w{i}" for i in range(start, start + 60))
    rows = [(1, text(0)), (7, text(0) + " end"), (7, text(500)), (9, text(900)), (9, text(900)), (None, text(0)), (3, None)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, gone_id int")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([rows[0], *rows[2:4], *rows[5:]])
    assert kept.columns == docs.columns


def test_the_whole_pipeline(spark, tmp_path):
    # Made-up documents: two languages, a line that repeats, a copy, and a text without letters.
    rng = random.Random(6)
    write = lambda letters, n=60: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    notice = write("abcd", 12)
    texts = [write("abcd") + "\n" + notice, write("abcd") + "\n" + notice, *(write("efgh") for _ in range(20)), "1 2 3"]
    rows = [(i, t, "x" if i < 2 else "y", f"s{i % 2}", len(t)) for i, t in enumerate([*texts, texts[2]])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, apply in corpus_pipeline.STAGES[:3]:
        docs = apply(spark, docs, str(tmp_path))
        seen.append({r.doc_id: r.text for r in docs.collect()})
    assert seen[0].keys() == set(range(24)) - {22}
    assert notice in seen[1][0] and notice not in seen[1][1]
    assert seen[2].keys() == seen[1].keys() - {23}
    tokens = byte_pairs.decode(spark, corpus_pipeline.run(spark, str(tmp_path))).collect()
    assert tokens and all(bytes(r.data).decode() == seen[2][r.doc_id] for r in tokens)


def test_held_out_languages(spark, medium):
    rows = language.document_languages(spark, medium).join(
        spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = rows.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_grades_order_unseen_texts(spark):
    # Made-up ratings: the more often a text says "good" instead of "bad", the better.
    rng = random.Random(4)
    noise = lambda: " ".join(rng.choice("klmnopqrst") * 3 for _ in range(20))
    text = {0: "awful bad ", 1: "bad good ", 2: "good great "}
    rows = [(i, text[i % 3] + noise()) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratings = spark.createDataFrame([(i, i % 3) for i, _ in rows[:200]] + [(None, 1), (1, None)],
                                    "doc_id long, grade int")
    graded = quality.grade_documents(spark, docs, quality.fit_grades(spark, docs, ratings))
    unseen = [r for r in graded.collect() if r.doc_id >= 200]
    assert np.mean([round(r.expected_grade) == r.doc_id % 3 for r in unseen]) > 0.9
    assert all(a >= b for r in unseen for a, b in [r.tail_probabilities])


def test_mixing_reaches_the_weights_and_repeats_itself(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 3 > 0, "big").when(F.col("id") % 2 > 0, "small").alias("source"), F.lit(1).alias("mean"))
    mixed = mixing.mix_sources(spark, docs, {"big": 1, "small": 3})
    count = Counter(r.source for r in mixed.collect())
    assert mixed.columns == docs.columns and set(count) == {"big", "small"}
    assert abs(count["big"] - 1500) < 200 and abs(count["small"] - 4500) < 350
    assert mixing.mix_sources(spark, docs.withColumn("mixed_draws", F.lit(0))).columns[-1] == "mixed_draws"
    again = mixing.mix_sources(spark, docs, {"big": 1, "small": 3})
    assert sorted(mixed.collect()) == sorted(again.collect())


def test_a_rare_source_can_be_repeated_thousands_of_times(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") == 7, "rare").otherwise("big").alias("source"))
    count = Counter(r.source for r in mixing.mix_sources(spark, docs, {"big": 1, "rare": 1}).collect())
    assert abs(count["rare"] - 4500) < 350 and abs(count["big"] - 4500) < 350
    assert mixing.mix_sources(spark, docs, {"other": 1}).count() == 0


def test_candidates_inside_words(spark):
    # The keys are made up for the test.
    text = """{"api_key":"abcdef0123456789abcd"} key='0123456789abcdefXYZ==', aaaabbbbcccc1111.ddddeeeeffff2222 short1"""
    docs = spark.createDataFrame([(1, text, "a"), (2, None, None), (3, "", "b")], "doc_id long, text string, source string")
    found = secrets.describe(secrets.find_candidates(docs), ["the"]).collect()
    assert [(r.found, r.named, r.assigned) for r in found] == [
        ("abcdef0123456789abcd", 1, 1), ("0123456789abcdefXYZ==", 1, 1),
        ("aaaabbbbcccc1111", 1, 0), ("ddddeeeeffff2222", 1, 0)]


def test_short_values_of_secret_names(spark):
    # The passwords are made up for the test.
    text = """password = hunter2. PWD=ab;c {"db_password":"p@s,s!1","user":"someone"} the secret: 'x9!z' time: 12:30 a=bcdef"""
    docs = spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")
    assert [r.found for r in secrets.find_candidates(docs).collect()] == ["hunter2", "p@s,s!1", "x9!z"]


def test_forest_tells_made_up_secrets_from_long_words(spark):
    rng = random.Random(8)
    rows = []
    for i in range(200):
        key = "".join(rng.choices("0123456789abcdef", k=40))
        rows.append((i, f'the token = "{key}" and {"under" * 5} 4711471147114711 there' if i else None, "src/app"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secrets.find_candidates(docs).withColumn("is_secret", F.length("found") == 40)
    dictionary = secrets.frequent_words(docs)
    forest = secrets.train_forest(found.filter("doc_id < 100"), dictionary)
    judged = secrets.judge_findings(found, forest, dictionary).collect()
    assert len(judged) == 3 * 199 and all(r.is_secret == (len(r.found) == 40) for r in judged)


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = language.fit_languages(spark, empty)
    ratings = spark.createDataFrame([], "doc_id long, grade int")
    for result in (repeats.remove_repeated_passages(spark, empty),
                   near_duplicates.near_duplicate_groups(spark, empty),
                   line_runs.remove_repeated_runs(spark, empty), byte_pairs.encode(spark, empty),
                   language.identify_languages(spark, empty, model), mixing.mix_sources(spark, empty),
                   quality.grade_documents(spark, empty, quality.fit_grades(spark, empty, ratings)),
                   secrets.judge_findings(secrets.find_candidates(empty), None, [])):
        assert result.count() == 0
