"""Reproducible shuffle of a corpus into shards.

Rows are numbered in a fixed order, and a Feistel network permutes the numbers
0 .. n-1. As the permutation is a formula, the shard and slot of a row follow
from its number alone, and the row of a slot from the inverse formula: no
shuffled copy has to exist before readers can address it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from billfold.llm.frames import saved

ROUNDS = 4
_INDEX_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def number_rows(df: DataFrame, *order: str) -> DataFrame:
    """Add ``row_no``: 0, 1, 2 ... in ascending ``order``, nulls first.

    Rows that are equal in ``order`` take neighbouring numbers; name enough
    columns there that such rows are equal altogether. An empty table stays empty.
    Rows are range-partitioned, so no task sees more than one range; only one
    row per partition is summed in one place.
    """
    placed = saved(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())
    ).withColumn("_part", F.shiftright("_at", _INDEX_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    index = F.col("_at").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn("row_no", F.col("_before") + index)
        .drop("_part", "_at", "_before")
    )


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit mixing function (the finaliser of splitmix64) of ``x`` under ``key``."""
    x = x + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _round_keys(seed: int) -> list[int]:
    return [(seed * 0x9E3779B97F4A7C15 + (i + 1) * 0xD1B54A32D192ED03) % (1 << 64) for i in range(ROUNDS)]


def permute(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """The place of each of ``numbers`` (all in 0 .. n-1) in a permutation of 0 .. n-1.

    The network permutes the next power of four; a value that falls outside
    0 .. n-1 is sent through it again until it falls inside (cycle walking),
    which takes fewer than four passes on average. ``inverse`` undoes the permutation.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = _round_keys(seed)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        if inverse:
            for key in reversed(keys):
                left, right = right ^ (_mixed(left, key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (_mixed(right, key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def shuffle_into_shards(df: DataFrame, shards: int, seed: int, *order: str) -> DataFrame:
    """Add ``row_no``, ``shard`` (0 .. shards-1) and ``slot`` (gapless from 0 in each shard).

    Shards differ by at most one row. The result depends only on the rows, their
    ``order``, ``shards`` and ``seed``, not on files or partitions. Null order
    values sort first; an empty table gives an empty result; existing columns of
    the added names are replaced.
    """
    numbered = number_rows(df.drop("row_no", "shard", "slot"), *order)
    n = numbered.count()

    @pandas_udf("long")
    def place(row_no: pd.Series) -> pd.Series:
        return pd.Series(permute(row_no.to_numpy(), n, seed))

    return (
        numbered.withColumn("_place", place("row_no"))
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_place")
    )
