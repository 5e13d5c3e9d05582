"""Drill-down requests answered from a few stored totals instead of the facts.

Most requests name only some columns of the fact, so a table of totals by
those columns gives the same answer from far fewer rows.  Which tables are
worth keeping is chosen greedily: each time the one that saves the requests
together the most rows.  Only candidates that could be chosen are counted.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlscope.operators.drilldown import DRILLDOWN_SCHEMA, Request, run_requests, valid_requests
from pnlscope.schema import FACT_COLUMNS, FACT_SCHEMA

MOST_SUMMARIES = 5
AMOUNT = "pnl"

Columns = tuple[str, ...]


def needed_columns(spark: SparkSession, requests: list[Request]) -> dict[int, Columns]:
    """The fact columns, in alphabetical order, that each valid request and its answer refer to."""
    facts, known, found = spark.createDataFrame([], FACT_SCHEMA), {}, {}
    for request in requests:
        texts = (request.filter_condition, request.drilldown_dim)
        for text in texts:
            if text not in known:
                # The analyzed projection knows columns however the text spells them.
                plan = facts.select(F.expr(text).alias("value"))._jdf.queryExecution().analyzed()
                names = plan.references().mkString("\n").lower().split("\n")
                known[text] = {name.rsplit("#", 1)[0] for name in names}
        used = known[texts[0]] | known[texts[1]] | {"scenarioid"}
        found[request.request_id] = tuple(sorted(c for c in FACT_COLUMNS if c.lower() in used))
    return found


def numbered_counts(base: DataFrame, candidates: list[Columns]) -> DataFrame:
    """Number of distinct value combinations of each column set: ``number`` of the set and ``count``.

    Each set is grouped by tasks of its own: none has to hold the combinations
    of all sets together.
    """
    return reduce(DataFrame.unionByName, [
        base.groupBy(*candidate).agg(F.lit(number).alias("number")).groupBy("number").count()
        for number, candidate in enumerate(candidates)])


def group_counts(base: DataFrame, candidates: list[Columns]) -> dict[Columns, int]:
    """``numbered_counts`` by column set, from one job."""
    if not candidates:
        return {}
    counted = {row["number"]: row["count"] for row in numbered_counts(base, candidates).collect()}
    return {candidate: counted.get(number, 0) for number, candidate in enumerate(candidates)}


@dataclass
class Choice:
    """Kept summaries in the order of their choice, and what each request reads."""
    kept: list[Columns] = field(default_factory=list)
    sizes: dict[Columns, int] = field(default_factory=dict)
    facts: int = 0

    def summary(self, needed: Columns) -> Columns | None:
        """The smallest kept summary that can answer, the first of equal ones; none if only the facts can."""
        able = [s for s in self.kept if AMOUNT not in needed and set(needed) <= set(s)]
        return min(able, key=self.sizes.__getitem__, default=None)

    def rows_read(self, needed: Columns) -> int:
        summary = self.summary(needed)
        return self.facts if summary is None else self.sizes[summary]


def choose_summaries(needed: list[Columns], sizes: dict[Columns, int], facts: int,
                     most: int = MOST_SUMMARIES) -> Choice:
    """Greedy choice of up to ``most`` column sets that lower the rows read by all requests together.

    Equal savings go to the smaller summary, then to the alphabetically first
    column list.
    """
    choice = Choice([], sizes, facts)
    candidates = sorted({n for n in needed if AMOUNT not in n})
    while len(choice.kept) < most:
        now = sum(map(choice.rows_read, needed))
        tried = [(sum(map(Choice([*choice.kept, c], sizes, facts).rows_read, needed)), sizes[c], c)
                 for c in candidates if c not in choice.kept]
        best = min(tried, default=(now,))
        if best[0] >= now:
            break
        choice.kept.append(best[2])
    return choice


def choose_counted(base: DataFrame, needed: list[Columns], facts: int, sizes: dict[Columns, int]) -> Choice:
    """``choose_summaries`` over ``base``, counting only the column sets that could be chosen.

    A set has at least as many groups as each of its subsets.  Sets that are
    not in ``sizes`` yet are tried with that least size; if one is chosen even
    so, it is counted, added to ``sizes``, and the choice made again.
    """
    while True:
        least = {n: sizes.get(n, max((size for s, size in sizes.items() if set(s) < set(n)), default=0))
                 for n in needed if AMOUNT not in n}
        choice = choose_summaries(needed, least, facts)
        uncounted = [s for s in choice.kept if s not in sizes]
        if not uncounted:
            return choice
        sizes.update(group_counts(base, uncounted[:1]))


@dataclass
class SummaryReport:
    """``routes`` tells what each request reads, ``answers`` holds the result rows, ``paths`` the summaries."""
    routes: DataFrame
    answers: DataFrame
    paths: dict[Columns, str]


def summary_job(spark: SparkSession, base: DataFrame, requests: DataFrame, folder: str) -> SummaryReport:
    """Store the summaries worth keeping under the new ``folder``, and answer every request from its own.

    ``base`` holds the deduplicated base rows; it is read to count and total
    the groups, and by requests that no summary can answer.  A request that
    fails on the data gets no route and has no say in the choice.
    """
    accepted, _ = valid_requests(spark, requests)
    needed = needed_columns(spark, accepted)
    base.write.parquet(f"{folder}/base")
    base = spark.read.schema(base.schema).parquet(f"{folder}/base")
    facts, sizes, paths, runs = base.count(), {}, {}, []
    answered_by: dict[int, tuple[Columns | None, int]] = {}
    left = accepted
    while True:
        choice = choose_counted(base, [needed[r.request_id] for r in left], facts, sizes)
        route = {r.request_id: choice.summary(needed[r.request_id]) for r in left}
        # After the first pass only requests that a failed one had led to another summary are left.
        todo = [r for r in left if answered_by.get(r.request_id, ("", 0))[0] != route[r.request_id]]
        if not todo:
            break
        failed = set()
        for summary in {route[r.request_id] for r in todo}:
            if summary is not None and summary not in paths:
                paths[summary] = f"{folder}/summary-{'-'.join(summary)}"
                (base.groupBy(*summary).agg(F.sum(F.col(AMOUNT).cast("double")).alias(AMOUNT))
                 .write.parquet(paths[summary]))
            source = base if summary is None else spark.read.parquet(paths[summary])
            own = [r for r in todo if route[r.request_id] == summary]
            runs.append(run_requests(spark, source, own, stored=source))
            answered_by |= {r: (summary, len(runs) - 1) for r in runs[-1].answered}
            failed |= set(runs[-1].failed)
        left = [r for r in left if r.request_id not in failed]
    rows = [(r, list(needed[r]), None if s is None else list(s), choice.rows_read(needed[r])) for r, s in route.items()]
    routes = spark.createDataFrame(
        rows, "drilldown_request_id long, needed array<string>, summary array<string>, rows_read long")
    answers = spark.createDataFrame([], DRILLDOWN_SCHEMA)
    for number, run in enumerate(runs):
        own = [r for r in route if answered_by[r][1] == number]
        answers = answers.unionByName(run.results.filter(F.col("drilldown_request_id").isin(own)))
    return SummaryReport(routes, answers, {s: paths[s] for s in choice.kept if s in paths})
