"""Positional parsing of P&L lines as column expressions.

A record is ``busDate,dealId,prodId,portFolioId,scenarioId,pnl,tag``: split on
every comma with no quoting, empty fields kept.  Only the two numeric fields
are trimmed, of every character up to U+0020 at both ends, as the JVM's
``String.trim`` does.  Everything runs inside Spark's generated code; no
Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_COUNT = 7

# Characters U+0000 to U+0020, trimmed from both ends of a numeric field.
_EDGE_CONTROLS = "".join(chr(c) for c in range(0x21))
# A decimal number with optional exponent, or NaN / Infinity, optionally signed.
_NUMBER_TEXT = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$"

# Reasons a record is rejected, in the order they are checked.
NULL_VALUE = "null_value"
FIELD_COUNT_REASON = "field_count"
BAD_SCENARIO = "bad_scenario"
BAD_PNL = "bad_pnl"


def decode_utf8(col: Column | str) -> Column:
    """Binary payload to text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def split_fields(text: Column) -> Column:
    """All comma-separated fields, trailing empty ones included."""
    return F.split(text, ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field by zero-based position, null when the record is shorter."""
    return F.get(fields, index)


def trim_edges(text: Column) -> Column:
    return F.trim(text, F.lit(_EDGE_CONTROLS))


def parse_int(text: Column) -> Column:
    """Strict 32-bit integer, null when the trimmed text is not one.

    Only an optionally signed run of ASCII digits within 32 bits counts;
    fractions (``7.0``), exponents and overflow give null.  The pattern comes
    first because a cast also drops characters above U+0020, such as DEL.
    """
    trimmed = trim_edges(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed).try_cast("int")


def parse_float(text: Column) -> Column:
    """Decimal text to the nearest 32-bit float, null when not a number."""
    trimmed = trim_edges(text)
    return F.when(trimmed.rlike(_NUMBER_TEXT), trimmed.try_cast("float"))


def parsed_columns(text: Column, event_time: Column) -> list[Column]:
    """Typed fact columns of one record, plus the reject ``reason``.

    ``reason`` is null for a record that parses; the fact columns are then
    the record's values.  ``uid`` glues fields 0-4 as sent and the tag with
    no separator, matching what earlier loads stored.
    """
    fields = split_fields(text)
    scenario = parse_int(field(fields, 4))
    pnl = parse_float(field(fields, 5))
    reason = (
        F.when(text.isNull(), F.lit(NULL_VALUE))
        .when(F.size(fields) != FIELD_COUNT, F.lit(FIELD_COUNT_REASON))
        .when(scenario.isNull(), F.lit(BAD_SCENARIO))
        .when(pnl.isNull(), F.lit(BAD_PNL))
    )
    return [
        field(fields, 0).alias("busDate"),
        field(fields, 1).alias("dealId"),
        field(fields, 2).alias("prodId"),
        field(fields, 3).alias("portFolioId"),
        scenario.alias("scenarioId"),
        pnl.alias("pnl"),
        field(fields, 6).alias("baseOrWhatIf"),
        F.concat(*(field(fields, i) for i in (0, 1, 2, 3, 4, 6))).alias("uid"),
        event_time.alias("eventTime"),
        reason.alias("reason"),
    ]


def reject_reason(text: Column) -> Column:
    """Only the reject reason of a record (null when it parses)."""
    return parsed_columns(text, F.lit(None).cast("timestamp"))[-1]
