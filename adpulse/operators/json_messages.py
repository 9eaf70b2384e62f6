"""JSON payloads of the click and login topics.

A payload is bad when it is null or is not a JSON object (truncated text,
HTML from a gateway, a bare array or scalar). Fields of a good object are
read by exact name as text: a JSON string gives its content, any other JSON
value its JSON text, so quoted and unquoted numbers read alike and are typed
afterwards. Unknown fields are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.text import decode_utf8
from adpulse.operators.rows import check_on_error, fail_if, rows_where
from adpulse.sources.messages import distinct_records, record_id

JSON_SPACES = " \t\n\r"
#: How deep objects may lie inside a payload for its numbers to keep their text.
NESTED = 4
_END = uuid.uuid4().hex


def text_schema(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def json_problem(payload: Column) -> Column:
    """``null_payload``, ``not_json`` or null for a JSON object.

    Spark's parsers stop at the end of the first value, so the payload is read
    as the first of two array elements: anything after the object breaks the
    array or adds an element. The second is a text that no payload can know."""
    pair = F.from_json(F.concat(F.lit("["), payload, F.lit(f',"{_END}"]')), "array<string>", {"allowSingleQuotes": "false"})
    whole = F.btrim(payload, F.lit(JSON_SPACES)).startswith("{") & (F.size(pair) == 2) & (pair[1] == _END)
    return F.when(payload.isNull(), "null_payload").when(~F.coalesce(whole, F.lit(False)), "not_json")


def _as_sent(payload: Column, field: str, text: Column) -> Column:
    """A number's own JSON text: the parser would write ``1.50`` as ``1.5``.
    Objects inside the payload can have a field of the same name, so they are
    taken out first."""
    outer = payload
    for _ in range(NESTED):
        outer = F.regexp_replace(outer, r'([:,\[]\s*)\{[^{}]*\}', "$1null")
    sent = F.regexp_extract(outer, f'"{field}"\\s*:\\s*(-?[0-9]+(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?)\\s*[,}}]', 1)
    number = text.contains(".") & text.rlike("^-?[0-9]+[.][0-9]+(E-?[0-9]+)?$")
    return F.when(number, F.when(sent.try_cast("double") == text.try_cast("double"), sent).otherwise(text)).otherwise(text)


def _with_object(recs: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``j``, the wire fields of ``payload`` as text."""
    return recs.withColumn("j", F.from_json("payload", text_schema(fields))) \
        .withColumn("j", F.struct(*[_as_sent(F.col("payload"), f, F.col("j")[f]).alias(f) for f in fields]))


def parse_objects(msgs: DataFrame, fields: list[str], carry: list[str] | None = None,
                  on_error: str = "reject") -> DataFrame:
    """Good deliveries with each wire field as a text column ``j.<field>``;
    ``carry`` names envelope columns to keep (for ordering in streams).
    Repeats are left in: callers drop them from the fields they keep.
    ``on_error="fail"`` stops the job at the first bad payload instead of
    leaving it to ``bad_messages``."""
    check_on_error(on_error)
    carry = carry or []
    recs = msgs.select(record_id().alias("record_id"), decode_utf8("value").alias("payload"), *carry)
    if on_error == "fail":
        recs = fail_if(recs, json_problem(F.col("payload")), F.col("record_id"))
    # The JSON is parsed inside a generator, so filters on the parsed fields
    # are not pushed below it and never parse a payload a second time.
    return rows_where(_with_object(recs, fields), json_problem(F.col("payload")).isNull(), ["record_id", *carry, "j"])


def unusable_messages(msgs: DataFrame, fields: list[str], problem: Callable[[Column], Column]) -> DataFrame:
    """Deliveries that a job cannot use: ``record_id, topic, payload, reason``.
    ``problem`` says what is wrong with a parsed object, or gives null."""
    recs = msgs.select(record_id().alias("record_id"), "topic", decode_utf8("value").alias("payload"))
    reason = F.coalesce(json_problem(F.col("payload")), problem(F.col("j")))
    return rows_where(_with_object(recs, fields).withColumn("reason", reason), F.col("reason").isNotNull(),
                      ["record_id", "topic", "payload", "reason"])


def bad_messages(*tables: DataFrame) -> DataFrame:
    """Records whose payload is null or not a JSON object, with the reason."""
    out = None
    for t in tables:
        recs = t.select(record_id().alias("record_id"), "topic", decode_utf8("value").alias("payload"))
        bad = distinct_records(recs.withColumn("reason", json_problem(F.col("payload"))).where(F.col("reason").isNotNull()))
        out = bad if out is None else out.unionByName(bad)
    return out
