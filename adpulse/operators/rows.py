"""Row selection for parse-then-classify steps, and dealing rows to tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Keep ``columns`` of the rows where ``condition`` holds, evaluating the
    columns and the condition once per row.

    A plain ``where`` after a parsing projection is pushed below it by the
    optimizer with the parse expressions inlined into the predicate, so every
    line is split and checked twice. Emitting zero or one row per input row
    through a generator keeps the parse in a single projection.
    """
    packed = F.struct(*[F.col(c) for c in columns])
    element = df.select(packed.alias("_row")).schema["_row"].dataType
    empty = F.array().cast(T.ArrayType(element))
    return df.select(F.inline(F.when(condition, F.array(packed)).otherwise(empty)))


# Rows that are grouped in memory are cut by number: shuffles pack very many
# short rows into few bytes.
ROWS_PER_TASK = 1_000_000


def dealt(df: DataFrame, at_most: int, rows_per_task: int, *keys: str) -> DataFrame:
    """``df``, which has ``at_most`` so many rows, dealt out by ``keys`` to
    tasks of about ``rows_per_task`` rows. Grouping by the keys, or by them and
    more columns, then needs no other shuffle, and its memory does not grow
    with the table."""
    tasks = max(at_most // rows_per_task + 1, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)


ON_ERROR_CHOICES = ("reject", "fail")


def fail_if(df: DataFrame, problem: Column, what: Column) -> DataFrame:
    """Fail the job at the first row with a non-null ``problem``; the message
    names the row (``what``) and the problem. The check sits in a filter, so
    it runs for every row and cannot be pruned away."""
    message = F.concat(F.lit("unprocessable row "), F.coalesce(what.cast("string"), F.lit("null")),
                       F.lit(": "), problem)
    return df.where(F.when(problem.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR_CHOICES:
        raise ValueError(f"on_error must be one of {ON_ERROR_CHOICES}, not {on_error!r}")
