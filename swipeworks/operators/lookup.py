"""Attaching fitted lookup tables to transaction rows.

A fitted statistic is a small DataFrame keyed by one or more columns.  It is
computed once, stored in the session's shared folder, and broadcast only when
its row count is within ``BROADCAST_MAX_ROWS``; larger lookups (per-card tables
grow with the data) take a shuffle join, where AQE splits a hot key's partition.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeworks.session import store

# Largest lookup that is shipped whole to every task.
BROADCAST_MAX_ROWS = 500_000


class Lookup:
    """A fitted, keyed table and how to join it."""

    def __init__(self, table: DataFrame, keys: list[str], null_safe: bool = False,
                 max_broadcast_rows: int = BROADCAST_MAX_ROWS):
        self.keys = list(keys)
        self.null_safe = null_safe
        self.table = store(table, "lookup")
        self.rows = self.table.count()
        self.broadcast = self.rows <= max_broadcast_rows

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        return attach(df, self.table, self.keys, null_safe=self.null_safe,
                      broadcast=self.broadcast, how=how)


@contextmanager
def kept(df: DataFrame):
    """Cache ``df`` while the block runs, unless the caller already cached it."""
    if df.is_cached:
        yield df
        return
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cached
    finally:
        cached.unpersist()


def attach(df: DataFrame, table: DataFrame, keys: list[str], null_safe: bool = False,
           broadcast: bool = False, how: str = "left") -> DataFrame:
    """Left-join ``table`` to ``df`` on ``keys``; the row count never changes.

    With ``null_safe`` a NULL key matches a NULL key (Catalyst still plans an
    equi-join on the null-safe comparison).
    """
    alias = {k: f"__key_{i}" for i, k in enumerate(keys)}
    values = [c for c in table.columns if c not in alias]
    right = table.select(*[F.col(k).alias(a) for k, a in alias.items()], *values)
    if broadcast:
        right = F.broadcast(right)
    cond = [(F.col(k).eqNullSafe(F.col(a)) if null_safe else F.col(k) == F.col(a))
            for k, a in alias.items()]
    return df.join(right, cond, how).drop(*alias.values())


def scalars(df: DataFrame, **aggs) -> dict:
    """Evaluate one-row aggregates and return them as Python values.

    A one-row result has constant size whatever the table size, so it is
    safe to bring to the driver and use as literals.
    """
    row = df.agg(*[expr.alias(name) for name, expr in aggs.items()]).collect()[0]
    return row.asDict()
