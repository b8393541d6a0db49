"""Joins that stay spread over tasks when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys of a skewed join that are sent to every executor.
HOT_KEYS = 10_000


def unused(df: DataFrame, name: str) -> str:
    """``name``, or the first longer form of it that is no column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_hot(left: DataFrame, right: DataFrame, key: str, weight: str, spread: Column) -> DataFrame:
    """``left`` with the columns of ``right`` by ``key``, null where it has none; no key gathers in one task.

    ``right`` should be checkpointed or stored, holds every key once and in ``weight`` the number
    of its rows in ``left``. The HOT_KEYS heaviest keys are sent to all tasks; the
    others have at most one row in HOT_KEYS each and are joined by a shuffle, in
    which the rows already served are dealt out by ``spread``, any hash of a row.
    """
    values = F.struct(*(c for c in right.columns if c not in (key, weight)))
    salt, found, other = (unused(left, name) for name in ("_salt", "_found", "_other"))
    hot = F.broadcast(right.orderBy(F.desc(weight), key).limit(HOT_KEYS).select(key, values.alias(found)))
    cold = right.join(hot, key, "left_anti").select(key, F.lit(0).cast("long").alias(salt), values.alias(other))
    place = F.when(F.col(found).isNull() & F.col(key).isNotNull(), 0).otherwise(F.pmod(spread, F.lit(1 << 20)) + 1)
    joined = left.join(hot, key, "left").withColumn(salt, place.cast("long")).join(cold, [key, salt], "left")
    return joined.select(*left.columns, F.coalesce(found, other).alias(found)).select(*left.columns, f"{found}.*")
