"""Drill-down requests: validation, answering, result-key checks.

A request is two SQL fragments written by users: a boolean filter and a
dimension expression over the fact columns.  Answering a request totals the
base rows the filter keeps, by dimension value and scenario.

Fragments are checked with Spark's own parser and analyzer against the fact
schema (on an empty DataFrame, so no data is read), plus a token scan that
refuses subqueries and functions that are nondeterministic or call into the
runtime, and finally Spark's own determinism check.  Only fragments that pass
are ever placed in a plan.

Many requests are answered in one scan: each distinct filter and dimension
text is evaluated once per row, each request becomes
``when(filter, struct(id, dim))``, the non-null entries are exploded and a
single aggregation totals them all.  If a scan fails on the data (an invalid
cast under ANSI rules, say), the requests whose text holds the fragment
Spark names in the error are retried alone and the rest together again;
without such a hint the requests are split in halves.  Failing requests are
isolated while the rest still run.
"""

from __future__ import annotations

import logging
import re
import uuid
from contextlib import contextmanager
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlscope.schema import DRILLDOWN_KEY, DRILLDOWN_SCHEMA, FACT_SCHEMA
from pnlscope.session import new_work_dir

# Functions whose result is random, depends on where a row is processed, or
# that reach into the JVM by reflection.
UNSAFE_FUNCTIONS = frozenset({
    "rand", "randn", "random", "uniform", "randstr", "uuid", "shuffle",
    "monotonically_increasing_id", "spark_partition_id", "input_file_name",
    "input_file_block_start", "input_file_block_length",
    "reflect", "java_method", "try_reflect",
})
# SQL states of failures that lie in the data or a fragment, not in storage or the cluster.
DATA_ERROR_STATES = ("21", "22", "P0")

_TOKEN = re.compile(
    r"""(?P<str>'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*")"""
    r"""|(?P<bq>`(?:[^`]|``)*`)"""
    r"""|(?P<comment>--[^\n]*|/\*.*?\*/)"""
    r"""|(?P<ident>[A-Za-z_][A-Za-z0-9_]*)"""
    r"""|(?P<open>\()"""
    r"""|(?P<other>\S)""",
    re.S,
)

REQUESTS_PER_SCAN = 256


def _is_unsafe(text: str) -> bool:
    """True when a fragment calls an unsafe function."""
    tokens = []
    for m in _TOKEN.finditer(text):
        kind = m.lastgroup
        if kind in ("str", "comment"):
            tokens.append(("lit", ""))
        elif kind == "bq":
            tokens.append(("ident", m.group()[1:-1].replace("``", "`")))
        elif kind == "ident":
            tokens.append(("ident", m.group()))
        else:
            tokens.append((kind, m.group()))
    for i, (kind, value) in enumerate(tokens):
        if kind != "ident":
            continue
        name = value.lower()
        calls = i + 1 < len(tokens) and tokens[i + 1][0] == "open"
        if calls and name in UNSAFE_FUNCTIONS:
            return True
    return False


@contextmanager
def _quiet_analysis():
    """Silence the per-error query-context log while fragments are judged.

    A refused fragment is an expected outcome here, not an error worth a
    logged stack trace.
    """
    quiet = PySparkLogger.getLogger("SQLQueryContextLogger")
    level = quiet.level
    quiet.setLevel(logging.CRITICAL)
    try:
        yield
    finally:
        quiet.setLevel(level)


class FragmentChecker:
    """Judges request fragments against the fact schema, once per text."""

    def __init__(self, spark: SparkSession):
        self._probe = spark.createDataFrame([], FACT_SCHEMA)
        self._other = spark.createDataFrame([], "_probe_key int")
        self._seen: dict[tuple[str, str], str | None] = {}
        self._parser = spark._jsparkSession.sessionState().sqlParser()
        self._subqueries = spark._jvm.org.apache.spark.sql.catalyst.expressions.SubqueryExpression

    def _nondeterministic(self, text: str) -> bool:
        """Spark's own verdict: a join condition must be deterministic.

        Placing the fragment inside a join condition makes the analyzer
        refuse it when any part is nondeterministic or reflective, including
        functions no list here names (registered UDFs, say).
        """
        try:
            self._probe.join(self._other, F.expr(f"(({text}) IS NULL) OR true")).schema
        except AnalysisException as error:
            return error.getCondition() == "INVALID_NON_DETERMINISTIC_EXPRESSIONS"
        return False

    def _analyze(self, text: str, kind: str) -> str | None:
        try:
            if kind == "filter":
                self._probe.filter(F.expr(text)).schema
            else:
                self._probe.groupBy(F.expr(text).alias("_d")).agg(F.count(F.lit(1))).schema
        except ParseException:
            return "parse"
        except AnalysisException:
            return "analysis"
        return None

    def check(self, text: str | None, kind: str) -> str | None:
        """Reason a fragment is refused (``empty_filter`` ...), else None."""
        key = (kind, text)
        if key not in self._seen:
            with _quiet_analysis():
                self._seen[key] = self._judge(text, kind)
        return self._seen[key]

    def _judge(self, text: str | None, kind: str) -> str | None:
        if text is None or not text.strip():
            return f"empty_{kind}"
        failure = self._analyze(text, kind)
        if failure == "parse":
            return f"bad_{kind}"
        parsed = self._parser.parseExpression(text)
        if self._subqueries.hasSubquery(parsed) or _is_unsafe(text):
            return f"unsafe_{kind}"
        if parsed.getClass().getSimpleName() in ("Alias", "MultiAlias"):
            return f"bad_{kind}"
        if failure == "analysis":
            return f"bad_{kind}"
        if self._nondeterministic(text):
            return f"unsafe_{kind}"
        return None

    def reason(self, filter_text: str | None, dim_text: str | None) -> str | None:
        return self.check(filter_text, "filter") or self.check(dim_text, "dim")

    def prepare(self, requests: list["Request"], threads: int = 8) -> None:
        """Judge every distinct fragment of a queue, several at a time.

        Analysis runs on the driver; concurrent calls overlap its latency.
        """
        todo = {(kind, text) for r in requests
                for kind, text in (("filter", r.filter_condition), ("dim", r.drilldown_dim))}
        todo -= set(self._seen)
        with _quiet_analysis(), ThreadPoolExecutor(max_workers=threads) as pool:
            judged = pool.map(lambda kt: (kt, self._judge(kt[1], kt[0])), sorted(todo, key=str))
            self._seen.update(judged)


@dataclass(frozen=True)
class Request:
    request_id: int
    filter_condition: str
    drilldown_dim: str


def collect_requests(requests: DataFrame) -> list[Request]:
    """The request queue on the driver.

    Requests are control data (a queue of a few hundred SQL fragments that
    must be compiled into plans), not fact data; their count does not grow
    with the store.
    """
    rows = requests.select("drilldown_request_id", "filter_condition", "drilldown_dim").collect()
    return [Request(r[0], r[1], r[2]) for r in rows]


def request_validation(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """One row per request: ``valid`` and the first ``reason`` that applies."""
    checker = FragmentChecker(spark)
    queue = collect_requests(requests)
    checker.prepare(queue)
    rows = []
    for r in queue:
        reason = checker.reason(r.filter_condition, r.drilldown_dim)
        rows.append((r.request_id, reason is None, reason))
    return spark.createDataFrame(
        rows, "drilldown_request_id bigint, valid boolean, reason string")


def drilldown(base: DataFrame, request_id: int, filter_condition: str,
              drilldown_dim: str) -> DataFrame:
    """Totals of the base rows a request's filter keeps, by dimension and scenario.

    The filter is its own predicate on top of the base slice, so an OR inside
    it cannot admit other tags; it reaches the scan when it can be pushed.
    """
    return base.filter(F.expr(filter_condition)).groupBy(
        F.lit(request_id).cast("long").alias("drilldown_request_id"),
        F.expr(drilldown_dim).cast("string").alias("dim_1"),
        F.col("scenarioId").alias("scenario_id"),
    ).agg(F.sum(F.col("pnl").cast("double")).alias("dim_1_pnl"))


def _fragment(text: str) -> str:
    """A validated fragment as a parenthesised SQL operand.

    Validation guarantees exactly one expression; the line breaks keep a
    trailing ``--`` comment from swallowing the closing parenthesis.
    """
    return f"(\n{text}\n)"


def _one_scan(base: DataFrame, batch: list[Request]) -> DataFrame:
    """All requests of ``batch`` answered by a single aggregation.

    Each distinct filter text is evaluated once per row, and each distinct
    dimension text once per row where at least one of its requests' filters
    holds (never on rows all of them exclude, as a lone request would).  The
    expressions are assembled as SQL text around the validated fragments, so
    a plan for hundreds of requests costs a few calls into the JVM.
    """
    filters = sorted({r.filter_condition for r in batch})
    dims = sorted({r.drilldown_dim for r in batch})
    f_col = {text: f"_f{i}" for i, text in enumerate(filters)}
    d_col = {text: f"_d{i}" for i, text in enumerate(dims)}
    users = {d: sorted({f_col[r.filter_condition] for r in batch if r.drilldown_dim == d})
             for d in dims}
    flagged = base.selectExpr(
        "*", *[f"{_fragment(text)} AS {name}" for text, name in f_col.items()],
    ).selectExpr(
        "scenarioId AS _scenario", "pnl AS _pnl", *f_col.values(),
        *[f"CASE WHEN {' OR '.join(users[text])} THEN CAST({_fragment(text)} AS STRING) END"
          f" AS {name}" for text, name in d_col.items()],
    )
    entries = ", ".join(
        f"CASE WHEN {f_col[r.filter_condition]} THEN named_struct("
        f"'drilldown_request_id', CAST({int(r.request_id)} AS BIGINT), "
        f"'dim_1', {d_col[r.drilldown_dim]}) END"
        for r in batch)
    hits = flagged.selectExpr("_scenario AS scenario_id", "_pnl AS pnl",
                              f"inline(array_compact(array({entries})))")
    return hits.groupBy(*DRILLDOWN_KEY).agg(
        F.sum(F.col("pnl").cast("double")).alias("dim_1_pnl")
    ).select(*DRILLDOWN_SCHEMA.fieldNames())


def _suspects(error: Exception, batch: list[Request]) -> list[Request]:
    """Requests whose fragments contain the expression a failed job names."""
    if not isinstance(error, PySparkException):
        return []
    try:
        fragments = [c.fragment() for c in error.getQueryContext()]
    except Exception:
        return []
    fragments = [f for f in fragments if f]
    return [r for r in batch
            if any(f in r.filter_condition or f in r.drilldown_dim for f in fragments)]


def _answer(base: DataFrame, batch: list[Request]) -> DataFrame:
    return drilldown(base, batch[0].request_id, batch[0].filter_condition,
                     batch[0].drilldown_dim) if len(batch) == 1 else _one_scan(base, batch)


def _lies_in_data(error: Exception) -> bool:
    """Whether the failure, or what caused it, is a data error by its SQL state."""
    if not isinstance(error, PySparkException):
        return False
    states = [error.getSqlState()]
    cause = getattr(error, "_origin", None)
    while cause is not None:
        if hasattr(cause, "getSqlState"):
            try:
                states.append(cause.getSqlState())
            except Py4JError:  # a Java exception without a SQL state
                pass
        cause = cause.getCause()
    return any(state and state.startswith(DATA_ERROR_STATES) for state in states)


def _used_columns(base: DataFrame, requests: list[Request]) -> DataFrame:
    """``base`` without the columns that no request mentions."""
    text = " ".join(f"{r.filter_condition} {r.drilldown_dim}" for r in requests).lower()
    if re.search(r"\(\s*\*", text):
        return base
    return base.select(*(c for c in base.columns if c in ("scenarioId", "pnl") or c.lower() in text))


@dataclass
class DrilldownRun:
    """``stored`` holds the base rows that were read; None if there was no request."""
    results: DataFrame
    answered: list[int]
    failed: list[int]
    stored: DataFrame | None = None


def run_requests(spark: SparkSession, base: DataFrame, accepted: list[Request],
                 per_scan: int = REQUESTS_PER_SCAN, stored: DataFrame | None = None) -> DrilldownRun:
    """Answer requests in shared scans, isolating any that fail on the data.

    The base rows are deduplicated once and kept, with the columns that
    requests use, for all scans and retries.  If the same rows are ``stored``
    already, by an earlier run say, these are read instead, unless they lack a
    column that a request uses.  A storage or cluster fault is raised, never
    taken for a bad request.

    Each scan's totals are written under the session's checkpoint folder and
    read back, so the returned DataFrame no longer depends on the scans.  A
    request that fails on every row (a bad literal cast, say) stops its scan
    at the first row of each task, so isolating it is cheap; the error names
    the failing fragment, and only its requests are retried alone.
    """
    work = new_work_dir(spark, "drilldown")
    parts: list[str] = []
    answered: list[int] = []
    failed: list[int] = []

    if accepted:
        used = _used_columns(base, accepted)
        if stored is None or not set(used.columns) <= set(stored.columns):
            used.write.parquet(f"{work}/base")
            stored = spark.read.parquet(f"{work}/base")

    def attempt(batch: list[Request]) -> None:
        path = f"{work}/part-{uuid.uuid4().hex[:12]}"
        try:
            _answer(stored, batch).write.parquet(path)
        except Exception as error:
            if not _lies_in_data(error):
                raise
            if len(batch) == 1:
                failed.append(batch[0].request_id)
                return
            suspects = _suspects(error, batch)
            if suspects and len(suspects) < len(batch):
                for r in suspects:
                    attempt([r])
                attempt([r for r in batch if r not in suspects])
                return
            half = len(batch) // 2
            attempt(batch[:half])
            attempt(batch[half:])
            return
        parts.append(path)
        answered.extend(r.request_id for r in batch)

    for start in range(0, len(accepted), per_scan):
        attempt(accepted[start:start + per_scan])
    if parts:
        results = spark.read.schema(DRILLDOWN_SCHEMA).parquet(*parts)
    else:
        results = spark.createDataFrame([], DRILLDOWN_SCHEMA)
    return DrilldownRun(results, answered, failed, stored)


def valid_requests(spark: SparkSession, requests: DataFrame) -> tuple[list[Request], dict[int, str]]:
    """Requests that pass validation, and the reasons of those that do not."""
    checker = FragmentChecker(spark)
    accepted, rejected = [], {}
    queue = collect_requests(requests)
    checker.prepare(queue)
    for r in queue:
        reason = checker.reason(r.filter_condition, r.drilldown_dim)
        if reason is None:
            accepted.append(r)
        else:
            rejected[r.request_id] = reason
    return accepted, rejected


def drilldown_batch(spark: SparkSession, base: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of every valid request in the queue, whatever its processed flag."""
    accepted, _ = valid_requests(spark, requests)
    return run_requests(spark, base, accepted).results


def key_violations(results: DataFrame, keys: list[str] = DRILLDOWN_KEY) -> DataFrame:
    """Key values that are null in any part or occur in more than one row."""
    counted = results.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return counted.filter((F.col("rows") > 1) | any_null)


def mark_processed(requests: DataFrame, answered: DataFrame) -> DataFrame:
    """The request table with answered pending requests flagged processed.

    ``answered`` holds the ids of requests the run answered.  Requests with a
    true or null flag, and pending ones that were rejected, keep their flag.
    """
    done = answered.select(F.col("drilldown_request_id").alias("_id")).distinct() \
        .withColumn("_done", F.lit(True))
    joined = requests.join(done, requests.drilldown_request_id == F.col("_id"), "left")
    flag = F.when((F.col("processed") == F.lit(False)) & F.col("_done").isNotNull(), F.lit(True)) \
        .otherwise(F.col("processed"))
    return joined.select("drilldown_request_id", "filter_condition", "drilldown_dim",
                         flag.alias("processed"))


def _over_base(sql: str) -> str:
    from pnlscope.operators.risk import over_view
    from pnlscope.operators.scenarios import BASE_SLICE_SQL
    return over_view("base_slice", BASE_SLICE_SQL, sql)


# Expected results as SQL (DuckDB dialect) over a ``pnl_facts`` view: request
# 101, portfolio PF-MACRO-01 by product.
DRILLDOWN_PF_MACRO_01_BY_PRODUCT_SQL = _over_base("""
SELECT CAST(101 AS BIGINT) AS drilldown_request_id, CAST(prodId AS VARCHAR) AS dim_1,
       scenarioId AS scenario_id, sum(CAST(pnl AS DOUBLE)) AS dim_1_pnl
FROM base_slice WHERE portFolioId = 'PF-MACRO-01' GROUP BY ALL
""")
