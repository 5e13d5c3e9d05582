"""The streaming ingest: topic -> fact store -> base totals.

1. ``facts`` parses each record once.  Of every micro-batch it keeps the first
   arrival of each identity (``arrivals``) and the records that do not parse
   (``rejects``).  Then it lets the ``store`` query take in the new arrivals:
   that one remembers every identity in its state and appends only unseen ones
   to the Parquet store.  It sees one micro-batch at a time, in order, so the
   earlier arrival always wins.
2. ``totals`` reads the store as a stream, totals the BASE facts per
   portfolio and scenario, and for each micro-batch upserts only the changed
   groups into the keyed totals table (a replace, never an add, so a
   replayed batch changes nothing).  The changed rows are also kept as a
   changelog.

The first arrivals of a micro-batch are found by grouping, which combines
copies before the shuffle and spills to disk, and the state lies in RocksDB:
no task has to hold its identities in memory.  A micro-batch that is replayed
after a failure adds the same arrivals again, which the state drops, and the
same rejects, which readers drop; the file sink's commit log makes the store
itself exact.  Because the totals are computed from what the store committed,
a record is counted in both or in neither, late records included.  Each query
has its own durable checkpoint; ``supervise`` stops the others if one fails.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pnlscope import sinks
from pnlscope.operators import dedup
from pnlscope.operators import messages as message_ops
from pnlscope.operators import scenarios
from pnlscope.plans.jobs import backfill_facts, without_held
from pnlscope.schema import FACT_COLUMNS, FACT_SCHEMA, IDENTITY, TOTALS_KEY, TOTALS_SCHEMA
from pnlscope.sources import files
from pnlscope.sources.versioned import VersionedTable


@dataclass(frozen=True)
class IngestPaths:
    """Where an ingest keeps its outputs and checkpoints (shared storage)."""
    root: str

    @property
    def store(self) -> str:
        return f"{self.root}/store"

    @property
    def arrivals(self) -> str:
        """First arrivals of each identity in each micro-batch, with the number of its copies there.

        Their ``uid`` is null where it only repeats the identity, see ``short_uid``.
        """
        return f"{self.root}/arrivals"

    @property
    def backfills(self) -> str:
        """Facts loaded from files; a stream's own folder shows only what the stream wrote."""
        return f"{self.root}/backfills"

    @property
    def line_rejects(self) -> str:
        return f"{self.root}/line_rejects"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def totals(self) -> str:
        return f"{self.root}/base_aggr"

    @property
    def changes(self) -> str:
        return f"{self.root}/base_aggr_changes"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/_checkpoints/{query}"


def _trigger(available_now: bool, interval: str) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval}


BYTES_PER_STATE_PARTITION = 256 << 20
BYTES_PER_MICRO_BATCH = 32 << 30  # of a folder of records; a replay then repeats at most so much


def state_partitions_for(spark: SparkSession, input_bytes: int) -> int:
    """State partitions for a stream over ``input_bytes`` of records.

    About 256 MB of input per partition and never fewer than the cluster's
    default parallelism.  The count is fixed by a stream's first run and
    kept in its checkpoint, so it should be chosen for the expected volume.
    """
    return max(spark.sparkContext.defaultParallelism,
               -(-input_bytes // BYTES_PER_STATE_PARTITION))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_MERGE_SESSIONS_KEY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
_DEFAULT_PROVIDER = "HDFSBackedStateStoreProvider"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start streams with ``partitions`` shuffle (and state) partitions.

    Streams started inside the block also keep their state in RocksDB
    (off the JVM heap, spilling to local disk and checkpointed incrementally)
    unless the session names another state store, and merge session windows
    before the shuffle, so that a busy key sends few rows.  A streaming query copies
    the session's settings when it starts, so both apply to the queries
    started inside this block only; both are then fixed by the checkpoint.
    """
    changed = {}
    provider = spark.conf.get(_PROVIDER_KEY, None)
    if provider is None or provider.endswith(_DEFAULT_PROVIDER):
        changed[_PROVIDER_KEY] = ROCKSDB_PROVIDER
    if spark.conf.get(_MERGE_SESSIONS_KEY, "false") != "true":
        changed[_MERGE_SESSIONS_KEY] = "true"
    if partitions is not None:
        changed["spark.sql.shuffle.partitions"] = str(partitions)
    before = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


ARRIVAL_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("copies", T.LongType()),
                               T.StructField("batch_id", T.LongType())])
REJECT_SCHEMA = "partition int, offset bigint, value string, reason string"


def short_uid(facts: DataFrame) -> DataFrame:
    """``facts`` with a null ``uid`` where it only repeats the identity, as it nearly always does.

    It is the widest column, and each step of the ingest would shuffle or write it.
    """
    return facts.withColumn("uid", F.when(F.col("uid") != F.concat(*IDENTITY), F.col("uid")))


def whole_uid(facts: DataFrame) -> DataFrame:
    """``facts`` with the ``uid`` that ``short_uid`` left out."""
    return facts.withColumn("uid", F.coalesce("uid", F.concat(*IDENTITY)))


def start_store_query(spark: SparkSession, paths: IngestPaths, load_no: int = 1,
                      forget_after: str | None = None) -> StreamingQuery:
    """Append the arrivals of identities not seen before to the store, then stop.

    Every identity is remembered for good.  With ``forget_after`` (``30
    days``) it is forgotten once the newest record is twice that later than
    its first arrival; a copy after that counts as a new fact.  A record that
    is itself more than ``forget_after`` behind the newest is then left out.
    Identities that a backfill loaded are left out too.
    """
    facts = spark.readStream.schema(ARRIVAL_SCHEMA).parquet(paths.arrivals).select(*FACT_COLUMNS)
    if forget_after is None:
        facts = facts.dropDuplicates(IDENTITY)
    else:
        facts = facts.withWatermark("eventTime", forget_after).dropDuplicatesWithinWatermark(IDENTITY)
    if files.exists(spark, paths.backfills):
        held = spark.read.schema(FACT_SCHEMA).parquet(paths.backfills).select(*IDENTITY)
        facts = facts.join(held, IDENTITY, "left_anti").select(*FACT_COLUMNS)
    return (whole_uid(facts).withColumn("load_no", F.lit(load_no))
            .writeStream.format("parquet")
            .option("path", paths.store)
            .option("checkpointLocation", paths.checkpoint("store"))
            .outputMode("append")
            .trigger(availableNow=True)
            .start())


def arrivals_writer(paths: IngestPaths, strict: bool = False, load_no: int = 1, forget_after: str | None = None):
    """foreachBatch function that parses a micro-batch once, for the rejects and for the store."""
    def write(records: DataFrame, batch_id: int) -> None:
        # Only rejects need their text, so a fact is kept without it.
        parsed = (short_uid(message_ops.parse_records(records, strict=strict))
                  .withColumn("text", F.when(F.col("reason").isNotNull(), F.col("text"))).persist())
        try:
            rejects = parsed.filter(F.col("reason").isNotNull())
            (rejects.select("partition", "offset", F.col("text").alias("value"), "reason")
             .write.mode("append").parquet(paths.rejects))
            first = dedup.first_arrivals(parsed.filter(F.col("reason").isNull()))
            (first.withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("append").parquet(paths.arrivals))
        finally:
            parsed.unpersist()
        query = start_store_query(records.sparkSession, paths, load_no, forget_after)
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return write


def start_fact_query(records: DataFrame, paths: IngestPaths, available_now: bool = True,
                     interval: str = "30 seconds", strict: bool = False,
                     load_no: int = 1, forget_after: str | None = None) -> StreamingQuery:
    """Parse and deduplicate records, and append the facts to the store.

    With ``strict`` an unparsable record stops the query instead of going to
    the quarantine.  Stop the query before a backfill and start it again
    afterwards.  ``load_no`` marks the rows that this run adds, and
    ``forget_after`` bounds the state, see ``start_store_query``.
    """
    return (records.writeStream.queryName("facts")
            .foreachBatch(arrivals_writer(paths, strict, load_no, forget_after))
            .option("checkpointLocation", paths.checkpoint("facts"))
            .trigger(**_trigger(available_now, interval))
            .start())


def store_stream(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The fact store, backfills included, read as a stream of committed files."""
    files.make_dirs(spark, paths.backfills)
    reader = spark.readStream.schema(FACT_SCHEMA)
    return reader.parquet(paths.store).unionByName(reader.parquet(paths.backfills))


def read_store(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The fact store as its readers see it, with the ``load_no`` that brought each row."""
    schema = T.StructType([*FACT_SCHEMA.fields, T.StructField("load_no", T.IntegerType())])
    store = spark.createDataFrame([], schema)
    for path in (paths.store, paths.backfills):
        if files.exists(spark, path):
            store = store.unionByName(spark.read.schema(schema).parquet(path))
    return store


def backfill(spark: SparkSession, lines: DataFrame, paths: IngestPaths, load_no: int = 1,
             partitions: int | None = None) -> None:
    """Load input files into the store of a stopped stream, then bring the totals up to date.

    Identities that the store holds are left out, so loading the same files
    again adds nothing.  Lines that do not parse go to ``line_rejects``.
    """
    report = backfill_facts(lines)
    report.rejects.write.mode("append").parquet(paths.line_rejects)
    new = without_held(report.facts, read_store(spark, paths))
    new.withColumn("load_no", F.lit(load_no)).write.mode("append").parquet(paths.backfills)
    if files.exists(spark, paths.store):
        update_totals(spark, paths, partitions)


def totals_writer(spark: SparkSession, paths: IngestPaths, jdbc: dict | None = None):
    """foreachBatch function upserting changed totals as snapshot ``batch + 1``.

    With ``jdbc`` (``url``, ``table``, ``properties``) the changed totals are
    also upserted into that database table, one staged statement per batch.
    """
    table = VersionedTable(spark, paths.totals, TOTALS_SCHEMA)

    def write(changed: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        earlier = [v for v in table.versions() if v < version]
        base_version = earlier[-1] if earlier else 0
        # The changed groups are read three times (key check, upsert,
        # changelog); keeping them avoids re-running the micro-batch.
        changed = changed.select(*TOTALS_SCHEMA.fieldNames()).persist()
        try:
            sinks.upsert(table, changed, TOTALS_KEY, version=version, base_version=base_version)
            if jdbc is not None:
                sinks.jdbc_upsert(spark, changed, jdbc["url"], jdbc["table"], TOTALS_KEY,
                                  jdbc.get("properties", {}))
            # Appended, never replaced: a replayed batch adds identical rows,
            # which readers drop.
            (changed.withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("append").parquet(f"{paths.changes}/batch_id={batch_id}"))
        finally:
            changed.unpersist()

    return write


def start_totals_query(spark: SparkSession, paths: IngestPaths, available_now: bool = True,
                       interval: str = "30 seconds", jdbc: dict | None = None) -> StreamingQuery:
    """Running base totals of the store, upserted per micro-batch."""
    totals = scenarios.base_totals(scenarios.base_slice(store_stream(spark, paths)))
    return (totals.writeStream.outputMode("update")
            .queryName("base_totals")
            .foreachBatch(totals_writer(spark, paths, jdbc))
            .option("checkpointLocation", paths.checkpoint("totals"))
            .trigger(**_trigger(available_now, interval))
            .start())


def supervise(spark: SparkSession, queries: list[StreamingQuery],
              timeout_s: float | None = None) -> None:
    """Wait for the queries; if one fails or has failed already, stop the others and raise."""
    try:
        while any(q.isActive for q in queries):
            spark.streams.awaitAnyTermination(timeout_s)
            spark.streams.resetTerminated()
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_ingest(spark: SparkSession, records: DataFrame, paths: IngestPaths,
               partitions: int | None = None, load_no: int = 1, forget_after: str | None = None,
               jdbc: dict | None = None) -> None:
    """Process all records available now, then bring the totals up to date.

    With ``availableNow`` triggers the totals query starts after the fact
    query has committed, so it sees the whole store; run continuously, the
    two queries run side by side under ``supervise``.
    """
    with state_partitions(spark, partitions):
        query = start_fact_query(records, paths, load_no=load_no, forget_after=forget_after)
    supervise(spark, [query])
    update_totals(spark, paths, partitions, jdbc)


def update_totals(spark: SparkSession, paths: IngestPaths, partitions: int | None = None,
                  jdbc: dict | None = None) -> None:
    """Total what the store has gained since the last time."""
    with state_partitions(spark, partitions):
        queries = [start_totals_query(spark, paths, jdbc=jdbc)]
    supervise(spark, queries)


def run_continuous(spark: SparkSession, records: DataFrame, paths: IngestPaths,
                   interval: str = "30 seconds", partitions: int | None = None,
                   jdbc: dict | None = None) -> None:
    """Run the ingest until a query fails or is stopped.

    The store folder is created up front so the totals query can start
    watching it before the first facts are committed.
    """
    files.make_dirs(spark, paths.store)
    with state_partitions(spark, partitions):
        queries = [start_fact_query(records, paths, False, interval),
                   start_totals_query(spark, paths, False, interval, jdbc)]
    supervise(spark, queries)


@dataclass
class IngestResult:
    store: DataFrame
    rejects: DataFrame
    totals: DataFrame
    changes: DataFrame


def read_outputs(spark: SparkSession, paths: IngestPaths) -> IngestResult:
    totals = VersionedTable(spark, paths.totals, TOTALS_SCHEMA).read()
    changes_schema = "portfolio_id string, scenario_id int, sum_pnl double, batch_id bigint"
    # A replayed batch writes its groups again, perhaps with another last digit.
    changes = (spark.read.schema(changes_schema).parquet(paths.changes)
               .groupBy("portfolio_id", "scenario_id", "batch_id").agg(F.min("sum_pnl").alias("sum_pnl"))
               .select("portfolio_id", "scenario_id", "sum_pnl", "batch_id")
               if files.exists(spark, paths.changes)
               else spark.createDataFrame([], changes_schema))
    rejects = (spark.read.schema(REJECT_SCHEMA).parquet(paths.rejects).dropDuplicates(["partition", "offset"])
               if files.exists(spark, paths.rejects)
               else spark.createDataFrame([], REJECT_SCHEMA))
    return IngestResult(read_store(spark, paths).select(*FACT_COLUMNS), rejects, totals, changes)


def _over(name: str, view_sql: str, sql: str) -> str:
    from pnlscope.operators.risk import over_view
    return over_view(name, view_sql, sql)


def _store_sql() -> str:
    from pnlscope.operators.messages import PARSE_FACTS_SQL
    return _over("facts", PARSE_FACTS_SQL, """
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY busDate, dealId, prodId, portFolioId, scenarioId, baseOrWhatIf, partition
      ORDER BY "offset") AS rn
    FROM facts) WHERE rn = 1)
SELECT busDate, dealId, prodId, portFolioId, scenarioId, pnl, baseOrWhatIf, uid, eventTime FROM (
  SELECT *, row_number() OVER (
    PARTITION BY busDate, dealId, prodId, portFolioId, scenarioId, baseOrWhatIf
    ORDER BY eventTime, partition, "offset") AS rw
  FROM firsts) WHERE rw = 1
""")


# Expected results as SQL (DuckDB dialect) over a ``pnl_messages`` view: the
# fact store an ingest of the whole topic keeps, and its base totals.
INGEST_STORE_SQL = _store_sql()

STREAM_BASE_TOTALS_SQL = _over("store", INGEST_STORE_SQL, """
SELECT portFolioId AS portfolio_id, scenarioId AS scenario_id, sum(CAST(pnl AS DOUBLE)) AS sum_pnl
FROM store WHERE baseOrWhatIf = 'BASE' GROUP BY ALL
""")
