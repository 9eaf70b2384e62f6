"""Shared text helpers: word splitting, let-binding and document keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
_GAP = "[ \\t-\\r]+"
#: Stands for a null document id wherever ids are compared: the smallest long.
NULL_ID = -(2 ** 63)


def words_of(text: Column) -> Column:
    """The words of a text: runs without ASCII white space. Null has none."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, _GAP)).otherwise(F.array().cast("array<string>"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, inside one expression."""
    return F.transform(F.array(value), body)[0]


def doc_key(docs: DataFrame) -> Column:
    """The document id as a long that is never null."""
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(NULL_ID).cast("long"))


def id_of(key: Column) -> Column:
    """Undo ``doc_key``."""
    return F.when(key != F.lit(NULL_ID).cast("long"), key)
