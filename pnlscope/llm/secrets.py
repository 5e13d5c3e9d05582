"""Find secrets in texts and remove false positives with a random forest.

A wide net first takes every long string of key-like characters and every
value that is assigned to a name like ``password``, however short.  A forest
trained on labelled findings then judges each by its length, how often the
kind of character changes in it, how much of it dictionary words cover, where
the text comes from and which words stand next to it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlscope.llm.staging import stage

SHORTEST = 16  # characters of a finding
SHORTEST_VALUE = 4  # the same after a secret-like name
LABELLED = 20_000  # most labelled findings that the forest is trained on
DICTIONARY = 200  # words
FEATURES = ["length", "changes", "digits", "distinct", "covered", "sample_path", "path_depth",
            "named", "assigned", "quoted", "word_before", "word_after"]

_KEY = rf"[A-Za-z0-9+/_\-]{{{SHORTEST},}}={{0,2}}"
_NAMES = r"(?i)(key|token|secret|passw|pwd|auth|credential|private)"
# A secret-like name up to its equals sign or colon, and the value behind it in the same word.
_ASSIGNED = rf"{_NAMES}[\w.\-]{{0,40}}[\"'`\]]*\s*[=:]+>?"
_VALUE = (rf"[\"'`]*+((?<=[\"'`])[^\s\"'`]{{{SHORTEST_VALUE},}}"
          rf"|[^\s\"'`,;]{{{SHORTEST_VALUE - 1},}}[^\s\"'`,;.)}}\]>])")
_SAMPLE_PATH = r"(?i)(test|example|sample|fixture|doc|demo)"


def frequent_words(documents: DataFrame, n: int = DICTIONARY) -> list[str]:
    """The ``n`` lower-case words of three to eight letters that most documents use."""
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"(?<![^\s])([a-z]{3,8})(?![^\s])"), F.lit(1)))
    rows = (documents.select(F.explode(words).alias("word")).groupBy("word").count()
            .orderBy(F.desc("count"), "word").limit(n).collect())
    return [row["word"] for row in rows]


def _lead() -> Column:
    """What stands before the finding in the same word."""
    return F.expr("substring_index(raw, found, 1)")


def assigned_to_name() -> Column:
    """Whether a finding is the value of a secret-like name."""
    return F.concat_ws(" ", "name", "before", _lead()).rlike(rf"{_ASSIGNED}\s*[\"'`]*$")


def find_candidates(documents: DataFrame) -> DataFrame:
    """Every key-like string with its neighbours: one row each.

    Takes ``doc_id``, ``text`` and ``source`` (the text's path or origin) and
    returns ``doc_id, path, word_no, found, raw, before, name, after``.  A
    candidate is an unbroken run of at least ``SHORTEST`` letters, digits and
    ``+/_-`` anywhere in a word, with up to two ``=`` behind it, that has a
    digit or 20 characters or more; ``raw`` is the whole word.  So
    ``key="..."`` and the parts of a dotted token are found too.  What a
    secret-like name is set to, by ``=`` or ``:``, is a candidate as a whole
    from ``SHORTEST_VALUE`` characters on, up to the next space.  Null texts have none.
    """
    words = F.split("text", r"\s+")
    at = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    spots = F.filter(F.transform("words", lambda w, i: F.when(
        (F.length(w) >= SHORTEST) | w.contains("=") | w.contains(":")
        | F.substring(F.get("words", i - 1), -2, 2).rlike("[=:]>?$"), i)), lambda i: i.isNotNull())
    inside = F.regexp_extract_all("raw", F.lit(_ASSIGNED + _VALUE), F.lit(2))
    behind = F.when(F.concat_ws(" ", "name", "before").rlike(f"{_ASSIGNED}$"),
                    F.regexp_extract_all("raw", F.lit(f"^{_VALUE}"), F.lit(1))).otherwise(F.array().cast("array<string>"))
    keys = F.filter(F.regexp_extract_all("raw", F.lit(_KEY), F.lit(0)), lambda key: (
        (key.rlike("[0-9]") | (F.length(key) >= 20)) & ~F.exists("assigned", lambda value: value.contains(key))))
    return (documents.select("doc_id", F.col("source").cast("string").alias("path"), words.alias("words"))
            .select("doc_id", "path", "words", F.explode(spots).alias("word_no"))
            .select("doc_id", "path", "word_no", at(F.col("word_no")).alias("raw"),
                    at(F.col("word_no") - 2).alias("name"), at(F.col("word_no") - 1).alias("before"),
                    at(F.col("word_no") + 1).alias("after"))
            .withColumn("assigned", F.array_distinct(F.concat(inside, behind)))
            .withColumn("found", F.explode(F.concat("assigned", keys))).drop("assigned"))


def describe(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's ``FEATURES``; a null path counts as an empty one."""
    found, path = F.col("found"), F.coalesce("path", F.lit(""))
    size = F.length(found)
    lead = _lead()

    def without(text: Column, pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    runs = F.length(F.regexp_replace(found, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x"))
    listed = "|".join(sorted((w for w in dictionary if w.isalpha()), key=lambda w: (-len(w), w)))
    covered = 1 - without(F.lower(found), listed) / size if listed else F.lit(0.0)
    values = {
        "length": size, "changes": runs / size, "digits": 1 - without(found, "[0-9]") / size,
        "distinct": F.size(F.array_distinct(F.split(found, ""))) / size, "covered": covered,
        "sample_path": path.rlike(_SAMPLE_PATH), "path_depth": F.size(F.split(path, "/")),
        "named": F.concat_ws(" ", "name", "before", lead).rlike(_NAMES),
        "assigned": F.col("before").rlike("[=:]$") | lead.rlike("[=:][\"'`]*$"),
        "quoted": F.col("raw").rlike("[\"'`]"),
        "word_before": F.col("before").rlike(r"^\p{L}+[,.]?$"),
        "word_after": F.col("after").rlike(r"^\p{L}+[,.]?$"),
    }
    return findings.withColumns({name: value.cast("double") for name, value in values.items()})


def train_forest(labelled: DataFrame, dictionary: list[str], limit: int = LABELLED,
                 trees: int = 20, seed: int = 1) -> PipelineModel | None:
    """Fit a forest on findings with ``is_secret``; None if they are not of both kinds.

    Rows without a label are left out.  At most ``limit`` rows are used, half
    of them of each kind if there are as many, chosen by a hash of the finding.
    """
    spark = labelled.sparkSession
    picked = [labelled.filter(F.col("is_secret") == kind)
              .orderBy(F.xxhash64("found", "doc_id", "word_no"), "found", "doc_id", "word_no").limit(limit // 2)
              for kind in (True, False)]
    rows = stage(spark, describe(picked[0].unionByName(picked[1]), dictionary)
                 .select(*FEATURES, F.col("is_secret").cast("double").alias("label")), "labelled")
    if rows.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed),
    ]).fit(rows)


def judge_findings(findings: DataFrame, model: PipelineModel | None, dictionary: list[str],
                   at_least: float = 0.5) -> DataFrame:
    """Every finding with the forest's ``score`` and whether it ``is_secret``.

    Without a model every finding scores 1, as nothing shows it to be false.
    """
    kept = ["doc_id", "word_no", "found"]
    if model is None:
        scored = findings.select(*kept, F.lit(1.0).alias("score"))
    else:
        scored = model.transform(describe(findings, dictionary)).select(
            *kept, vector_to_array("probability")[1].alias("score"))
    return scored.withColumn("is_secret", F.col("score") >= at_least)
