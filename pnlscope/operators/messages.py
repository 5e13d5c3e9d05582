"""Operators over topic records and input lines.

Records carry ``key, value`` (binary), ``topic, partition, offset`` and
``timestamp``.  Operators that compare a record with the ones before it in
its partition use a blocked prefix scan: offsets are cut into fixed-size
blocks, each block is scanned in its own task, and a small table of per-block
summaries carries the running value across blocks.  A partition holding a
third of the topic is then still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pnlscope.functions.parsing import (decode_utf8, field, parsed_columns,
                                        split_fields)
from pnlscope.schema import PUBLISH_TAGS

# Offsets per block of the prefix scans: large enough that the per-block
# summary table stays small, small enough that one block fits one task.
OFFSET_BLOCK = 1 << 20

PARTITION_ID = ["topic", "partition"]


# ---------------------------------------------------------------- lines --

def tag_and_key(lines: DataFrame, tag: str | Column) -> DataFrame:
    """Message key and value of each line.

    ``value`` is the line followed by a comma and the tag; ``key`` is field 1
    of the line split on every comma, null when the line has fewer than two
    fields.  One row per input row, identified by ``path`` and ``line_no``.
    """
    tag_col = F.lit(tag) if isinstance(tag, str) else tag
    return lines.select(
        "path",
        "line_no",
        field(split_fields(F.col("value")), 1).alias("key"),
        F.concat(F.col("value"), F.lit(","), tag_col).alias("value"),
    )


def checked_tag(tag: str) -> str:
    if tag not in PUBLISH_TAGS:
        raise ValueError(f"tag must be one of {PUBLISH_TAGS}, not {tag!r}")
    return tag


# ------------------------------------------------------------- records --

def decode_messages(messages: DataFrame) -> DataFrame:
    """Payload and key as UTF-8 text (invalid bytes become U+FFFD)."""
    return messages.select(
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "timestamp",
    )


def parse_records(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                  strict: bool = False) -> DataFrame:
    """Every record with its parsed fact columns and reject ``reason``.

    With ``strict`` an unparsable record fails the job (and a stream) with
    its partition, offset and reason instead of going to the rejects.
    """
    text = decode_utf8("value")
    parsed = messages.select(*keep, *parsed_columns(text, F.col("timestamp")),
                             text.alias("text"))
    if not strict:
        return parsed
    failure = F.raise_error(F.concat(
        F.lit("unparsable record at partition "), F.col("partition").cast("string"),
        F.lit(", offset "), F.col("offset").cast("string"), F.lit(": "), F.col("reason")))
    return parsed.filter(F.when(F.col("reason").isNotNull(), failure).isNull())


def parse_facts(messages: DataFrame) -> DataFrame:
    """Records that parse, as typed facts keyed by partition and offset."""
    return (
        parse_records(messages)
        .filter(F.col("reason").isNull())
        .drop("reason", "text")
    )


def parse_rejects(messages: DataFrame) -> DataFrame:
    """Records that do not parse, with the first reason that applies."""
    return (
        parse_records(messages)
        .filter(F.col("reason").isNotNull())
        .select("partition", "offset", F.col("text").alias("value"), "reason")
    )


def reject_summary(messages: DataFrame) -> DataFrame:
    """Rejected records per topic partition, UTC day of record time and reason.

    The quarantine's shape over time: a new reason or a jump on one
    partition points at a broken producer before totals drift.
    """
    text = decode_utf8("value")
    reason = parsed_columns(text, F.col("timestamp"))[-1]
    return (
        messages.select("partition", F.to_date(F.to_utc_timestamp(
            F.col("timestamp"), F.current_timezone())).alias("record_date"),
                        reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("partition", "record_date", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def key_value_mismatch(messages: DataFrame) -> DataFrame:
    """Records whose key is not exactly the deal id inside the payload."""
    key = decode_utf8("key")
    deal = field(split_fields(decode_utf8("value")), 1)
    return messages.select(
        "partition", "offset", key.alias("key"), deal.alias("deal_in_value")
    ).filter(~F.col("key").eqNullSafe(F.col("deal_in_value")) | F.col("key").isNull()
             | F.col("deal_in_value").isNull())


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Identical key and payload delivered more than once."""
    return (
        messages.filter(F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .filter(F.col("copies") > 1)
        .select(
            decode_utf8("key").alias("key"),
            decode_utf8("value").alias("value"),
            "copies", "first_timestamp", "last_timestamp",
        )
    )


# ------------------------------------------------- ordered by offset --

def _with_block(messages: DataFrame, block: int) -> DataFrame:
    # Integer division keeps block numbers exact for any 64-bit offset.
    return messages.withColumn("_block", F.expr(f"offset div {int(block)}"))


def late_messages(messages: DataFrame, lateness_ms: int = 60_000,
                  block: int = OFFSET_BLOCK) -> DataFrame:
    """Records older than the partition's running maximum by over the lateness.

    ``max_seen`` is the largest timestamp among earlier offsets of the same
    topic partition; the first record of a partition is never late.
    """
    rows = _with_block(messages.select(*PARTITION_ID, "offset", "timestamp"), block)
    keys = PARTITION_ID + ["_block"]
    block_max = rows.groupBy(*keys).agg(F.max("timestamp").alias("_bmax"))
    carried = block_max.select(
        *keys,
        F.max("_bmax").over(
            Window.partitionBy(*PARTITION_ID).orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_carry"),
    )
    within = Window.partitionBy(*keys).orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_prev", F.max("timestamp").over(within)).join(carried, keys)
    max_seen = F.greatest("_prev", "_carry")
    lag_us = F.unix_micros(max_seen) - F.unix_micros(F.col("timestamp"))
    return (
        scanned.select("partition", "offset", "timestamp", max_seen.alias("max_seen"),
                       lag_us.alias("_lag_us"))
        .filter(F.col("_lag_us") > F.lit(lateness_ms * 1000))
        .select("partition", "offset", "timestamp", "max_seen",
                (F.unix_millis("max_seen") - F.unix_millis("timestamp")).alias("lag_ms"))
    )


def partition_offsets_summary(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per topic partition: counts, offset and time ranges, backward steps.

    ``backwards`` counts records whose timestamp is below that of the record
    with the next smaller offset.  The record before the first of a block is
    the last record of the previous non-empty block.
    """
    rows = _with_block(messages.select(*PARTITION_ID, "offset", "timestamp"), block)
    keys = PARTITION_ID + ["_block"]
    block_last = rows.groupBy(*keys).agg(F.max_by("timestamp", "offset").alias("_last"))
    carried = block_last.select(
        *keys,
        F.lag("_last").over(Window.partitionBy(*PARTITION_ID).orderBy("_block")).alias("_carry"),
    )
    within = Window.partitionBy(*keys).orderBy("offset")
    prev = F.coalesce(F.lag("timestamp").over(within), F.col("_carry"))
    stepped = rows.join(carried, keys).withColumn("_back", prev > F.col("timestamp"))
    return stepped.groupBy(*PARTITION_ID).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count_if(F.col("_back")).alias("backwards"),
    )


# ------------------------------------------------ time-based profiles --

def message_rate_by_minute(messages: DataFrame) -> DataFrame:
    """Records, payload bytes and rejects per whole UTC minute of record time.

    Works unchanged on a streaming DataFrame (update or complete mode).
    """
    text = decode_utf8("value")
    reason = parsed_columns(text, F.col("timestamp"))[-1]
    return (
        messages.groupBy(F.window("timestamp", "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("value_bytes"),
            F.count_if(reason.isNotNull()).alias("rejects"),
        )
        .select(F.col("w.start").alias("window_start"), "records", "value_bytes", "rejects")
    )


def deal_publish_sessions(messages: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Each key's records grouped into sessions split by quiet gaps.

    A record more than ``gap`` after the previous one of its key starts a new
    session.  Session windows merge locally before the shuffle, so a busy
    key sends its sessions, not its records, across the network.
    """
    return (
        messages.filter(F.col("key").isNotNull())
        .groupBy(decode_utf8("key").alias("key"),
                 F.session_window("timestamp", gap).alias("s"))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("records"),
        )
        .select("key", "session_start", "session_end", "records")
    )


# Expected results as SQL (DuckDB dialect) over ``pnl_messages`` and ``pnl_lines`` views.
_PARSED = """
WITH decoded AS (
  SELECT partition, "offset", timestamp, decode(value) AS text,
         coalesce(octet_length(value), 0) AS value_bytes
  FROM pnl_messages),
split AS (SELECT *, string_split(text, ',') AS f FROM decoded),
typed AS (
  SELECT *,
    regexp_replace(f[5], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS s_txt,
    regexp_replace(f[6], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS p_txt
  FROM split),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_txt, '[+-]?[0-9]+') THEN TRY_CAST(s_txt AS INTEGER) END AS sid,
    CASE WHEN regexp_full_match(p_txt,
      '[+-]?(NaN|Infinity|([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)')
      THEN TRY_CAST(p_txt AS FLOAT) END AS amount
  FROM typed),
judged AS (
  SELECT *, CASE WHEN text IS NULL THEN 'null_value'
                 WHEN len(f) <> 7 THEN 'field_count'
                 WHEN sid IS NULL THEN 'bad_scenario'
                 WHEN amount IS NULL THEN 'bad_pnl' END AS reason
  FROM parsed)
"""

PARSE_FACTS_SQL = _PARSED + """
SELECT partition, "offset", f[1] AS busDate, f[2] AS dealId, f[3] AS prodId, f[4] AS portFolioId,
       sid AS scenarioId, amount AS pnl, f[7] AS baseOrWhatIf,
       f[1] || f[2] || f[3] || f[4] || f[5] || f[7] AS uid, timestamp AS eventTime
FROM judged WHERE reason IS NULL
"""

PARSE_REJECTS_SQL = _PARSED + """
SELECT partition, "offset", text AS value, reason FROM judged WHERE reason IS NOT NULL
"""

KEY_VALUE_MISMATCH_SQL = """
SELECT partition, "offset", decode(key) AS key,
       CASE WHEN len(string_split(decode(value), ',')) >= 2
            THEN string_split(decode(value), ',')[2] END AS deal_in_value
FROM pnl_messages
WHERE key IS NULL OR value IS NULL OR len(string_split(decode(value), ',')) < 2
   OR decode(key) <> string_split(decode(value), ',')[2]
"""

REDELIVERED_MESSAGES_SQL = """
SELECT decode(key) AS key, decode(value) AS value, count(*) AS copies,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM pnl_messages WHERE value IS NOT NULL
GROUP BY key, value HAVING count(*) > 1
"""

LATE_MESSAGES_SQL = """
WITH seen AS (
  SELECT partition, "offset", timestamp,
         max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM pnl_messages)
SELECT partition, "offset", timestamp, max_seen,
       epoch_ms(max_seen) - epoch_ms(timestamp) AS lag_ms
FROM seen WHERE epoch_us(max_seen) - epoch_us(timestamp) > 60000000
"""

PARTITION_OFFSETS_SUMMARY_SQL = """
WITH stepped AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
  FROM pnl_messages)
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, min(timestamp) AS min_timestamp,
       max(timestamp) AS max_timestamp, count(*) FILTER (WHERE timestamp < prev) AS backwards
FROM stepped GROUP BY topic, partition
"""

TAG_AND_KEY_SQL = """
SELECT path, line_no,
       CASE WHEN len(string_split(value, ',')) >= 2 THEN string_split(value, ',')[2] END AS key,
       value || ',WHATIF' AS value
FROM pnl_lines
"""

SCAN_LINES_SQL = """
SELECT path, line_no, value FROM pnl_lines
WHERE starts_with(string_split(path, '/')[-1], 'base_')
"""

DECODE_MESSAGES_SQL = """
SELECT partition, "offset", decode(key) AS key, decode(value) AS value, timestamp FROM pnl_messages
"""

PENDING_REQUESTS_SQL = """
SELECT drilldown_request_id, filter_condition, drilldown_dim, processed
FROM drilldown_requests WHERE processed = false
"""

MESSAGE_RATE_BY_MINUTE_SQL = _PARSED + """
SELECT time_bucket(INTERVAL 1 minute, timestamp) AS window_start, count(*) AS records,
       sum(value_bytes) AS value_bytes, count(*) FILTER (WHERE reason IS NOT NULL) AS rejects
FROM judged GROUP BY 1
"""

DEAL_PUBLISH_SESSIONS_SQL = """
WITH records AS (SELECT decode(key) AS k, timestamp AS ts FROM pnl_messages WHERE key IS NOT NULL),
gaps AS (
  SELECT k, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 5 minute
                     THEN 1 ELSE 0 END AS starts
  FROM records WINDOW w AS (PARTITION BY k ORDER BY ts)),
numbered AS (
  SELECT k, ts, sum(starts) OVER (PARTITION BY k ORDER BY ts, starts DESC
                                  ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps)
SELECT k AS key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS records
FROM numbered GROUP BY k, session
"""

PUBLISH_JOB_SQL = """
WITH named AS (SELECT *, string_split(path, '/')[-1] AS name FROM pnl_lines)
SELECT path, line_no,
       CASE WHEN len(string_split(value, ',')) >= 2 THEN string_split(value, ',')[2] END AS key,
       value || ',' || CASE WHEN starts_with(name, 'base_') THEN 'BASE' ELSE 'WHATIF' END AS value
FROM named WHERE starts_with(name, 'base_') OR starts_with(name, 'whatif_')
"""
