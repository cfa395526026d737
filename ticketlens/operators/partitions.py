"""Dealing large tables out to tasks of a steady size.

Stored listings take a few bytes a row, so one file split can hold tens of millions of them. A group-by
over nearly unique rows would keep all of these in one task's memory before the shuffle. Dealt out by key
first, each task groups its own share only, and later steps on these keys need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 2_000_000


def task_count(df: DataFrame) -> int:
    """How many tasks share ``df``: more with more rows, and enough to keep the cluster busy.

    Counts the rows, which for a stored table reads no more than the footers of its files.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def dealt_by(df: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """``df`` with rows of equal ``keys`` in the same task, in as many ``tasks`` as its size needs."""
    return df.repartition(tasks or task_count(df), *keys)
