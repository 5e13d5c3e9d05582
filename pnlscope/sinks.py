"""Writers for messages and keyed result tables.

Result tables are keyed (``portfolio_id, scenario_id`` for totals;
``drilldown_request_id, dim_1, scenario_id`` for drill-down rows).  Every
writer checks the key first: a null or repeated key is refused before any
row is written, as the database key would refuse it.

Two bindings exist for each table: a versioned Parquet table on shared
storage (``VersionedTable``) and a JDBC table.  The JDBC writers follow the
documented Spark JDBC data source; the upsert stages rows in a side table
and merges them with one statement, so a micro-batch is one round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pnlscope.operators.drilldown import key_violations
from pnlscope.sources.versioned import VersionedTable


class KeyViolation(ValueError):
    """Rows with a null or repeated key were about to be written."""


def check_keys(df: DataFrame, keys: list[str]) -> None:
    """Refuse rows whose key is null or repeated, naming a few examples."""
    violations = key_violations(df, keys)
    examples = violations.take(5)
    if examples:
        raise KeyViolation(f"{violations.count()} null or repeated values of key {keys}, "
                           f"for example {examples}")


# ------------------------------------------------------------ messages --

def write_messages(messages: DataFrame, path: str) -> int:
    """Write ``key, value`` messages (plus any id columns) to a folder.

    Returns the number of messages written, observed on the write itself.
    The folder must not exist yet: each publish run writes its own folder,
    and publishing the same lines again gives the same messages.
    """
    seen = Observation("published")
    out = messages.withColumns({
        "key": F.col("key").cast("binary"), "value": F.col("value").cast("binary")})
    out.observe(seen, F.count(F.lit(1)).alias("messages")).write.parquet(path)
    return int(seen.get["messages"])


def write_messages_kafka(messages: DataFrame, brokers: str, topic: str) -> int:
    """Publish ``key, value`` to a Kafka topic; the key keeps a deal in one partition.

    Needs the Spark Kafka connector on the classpath.
    """
    seen = Observation("published")
    (messages.select(F.col("key").cast("binary").alias("key"),
                     F.col("value").cast("binary").alias("value"))
     .observe(seen, F.count(F.lit(1)).alias("messages"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", brokers)
     .option("topic", topic)
     .save())
    return int(seen.get["messages"])


# -------------------------------------------------- versioned tables --

def upsert(table: VersionedTable, updates: DataFrame, keys: list[str],
           version: int | None = None, base_version: int | None = None) -> int:
    """Insert new keys and replace the rows of existing ones.

    Rows are replaced, never added to, so applying the same updates twice
    changes nothing.  ``version``/``base_version`` pin the snapshot written
    and the one merged into, which makes a replayed micro-batch idempotent.
    """
    check_keys(updates, keys)
    current = table.read(base_version)
    kept = current.join(updates.select(*keys), keys, "left_anti")
    return table.write(kept.unionByName(updates.select(*table.schema.fieldNames())), version)


def replace(table: VersionedTable, rows: DataFrame, keys: list[str]) -> int:
    """Replace the whole table, after checking its key."""
    check_keys(rows, keys)
    return table.write(rows)


# ---------------------------------------------------------------- JDBC --

def jdbc_overwrite(rows: DataFrame, url: str, table: str, properties: dict) -> None:
    """Replace all rows; truncating keeps the table's key and grants."""
    (rows.write.mode("overwrite").option("truncate", True)
     .jdbc(url, table, properties=properties))


def jdbc_append(rows: DataFrame, url: str, table: str, properties: dict) -> None:
    rows.write.mode("append").jdbc(url, table, properties=properties)


def jdbc_execute(spark: SparkSession, url: str, statement: str, properties: dict) -> None:
    """Run one statement that changes rows."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().executeUpdate(statement)
    finally:
        conn.close()


def upsert_statement(table: str, stage: str, columns: list[str], keys: list[str]) -> str:
    """``INSERT ... ON CONFLICT`` moving staged rows into ``table`` by key.

    Column names are quoted as Spark's JDBC writer creates them.
    """
    def quote(name: str) -> str:
        return '"' + name.replace('"', '""') + '"'

    cols = ", ".join(quote(c) for c in columns)
    updates = ", ".join(f"{quote(c)} = EXCLUDED.{quote(c)}" for c in columns if c not in keys)
    conflict = ", ".join(quote(k) for k in keys)
    return (f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage} "
            f"ON CONFLICT ({conflict}) DO UPDATE SET {updates}")


def jdbc_upsert(spark: SparkSession, rows: DataFrame, url: str, table: str,
                keys: list[str], properties: dict) -> None:
    """Insert or replace rows by key: stage, then one ``INSERT ... ON CONFLICT``.

    The statement is PostgreSQL's; values travel as rows of the staging
    table, never spliced into SQL text.
    """
    check_keys(rows, keys)
    stage = f"{table}_stage"
    jdbc_overwrite(rows, url, stage, properties)
    statement = upsert_statement(table, stage, rows.columns, keys)
    jdbc_execute(spark, url, statement, properties)
