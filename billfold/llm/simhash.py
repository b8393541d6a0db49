"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint has a bit set where more than half of its
shingle hashes have it set, so that similar texts differ in few bits. To find
all fingerprints within a few bits of each other, the 64 bits are cut into
blocks: two fingerprints that differ in at most ``max_bits`` bits agree on all but
``max_bits`` of the blocks, so they meet under at least one choice of the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from billfold.llm.components import connected_components
from billfold.llm.frames import saved, text_or_empty
from billfold.operators.skew import unused

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Blocks that two fingerprints must share to be compared; more make rarer, longer keys.
SHARED_BLOCKS = 2
#: Fingerprints with equal blocks that one task compares; those of larger groups meet at midpoints.
COMPARED_GROUP = 8192

_ALL = (1 << 64) - 1

_words = re.compile(rb"[^\x20\x09-\x0D]+").finditer
_digest = xxhash.xxh64_intdigest
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of ``text`` as an unsigned 64-bit number; zero if it has no words.

    Words are runs of non-space characters with A-Z in lower case. Repeated
    shingles count each time; a text of fewer words is one shingle.
    """
    data = b" ".join([m[0] for m in _words(text.encode().translate(_LOWER))])
    if not data:
        return 0
    ends = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 32).tolist()
    ends.append(len(data))
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[shingle_words - 1:] or ends[-1:]
    ones, n = np.zeros(64, dtype=np.int64), len(last)
    for at in range(0, n, _HASHES_AT_ONCE):
        part = last[at:at + _HASHES_AT_ONCE]
        hashes = np.array([_digest(data[s:e], 42) for s, e in zip(starts[at:at + len(part)], part, strict=False)],
                          dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a non-null text column as a signed long of the same bits."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(
            np.array([fingerprint_of(x, shingle_words) for x in texts], dtype=np.uint64).astype(np.int64)
        )

    return of(text)


def _block_keys(max_bits: int) -> list[int]:
    """Bit masks of every choice of SHARED_BLOCKS of max_bits + SHARED_BLOCKS blocks of the 64 bits."""
    blocks = max_bits + SHARED_BLOCKS
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(masks, SHARED_BLOCKS)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _chains(fps: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join every two of ``fps`` within ``max_bits`` bits, directly or by a chain; fewer than ``fps``."""
    if len(fps) == 2:
        a, b = fps.tolist()
        if ((a ^ b) & _ALL).bit_count() <= max_bits:
            yield a, b
        return
    rest = fps.astype(np.uint64)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            for other in rest[near]:
                yield int(one.astype(np.int64)), int(other.astype(np.int64))
                reached.append(other)
            rest = rest[~near]


def close_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the distinct longs ``fp`` that differ in at most ``max_bits`` bits.

    Not every close pair gets a link of its own, but a chain of links joins the
    two, so that the connected components are those of all close pairs.
    Fingerprints meet in groups with equal blocks. Groups of up to COMPARED_GROUP
    are compared inside one task. In a larger group every fingerprint is sent to
    all numbers within half of ``max_bits`` bits of it: two fingerprints are close if
    and only if they meet at such a midpoint, and no midpoint has more of them than
    it has neighbours. So the work a fingerprint stays bounded in a group of any
    size. ``max_bits`` must be even, as close fingerprints meet half-way.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    keyed = fingerprints.select("fp", F.posexplode(F.array(*(
        F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in _block_keys(max_bits)))).alias("mask", "key"))
    sizes = saved(keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    shared = keyed.join(sizes, ["mask", "key"])
    groups = (
        shared.where(F.col("n") <= COMPARED_GROUP).groupBy("mask", "key").agg(F.collect_list("fp").alias("fps"))
    )

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for fps in batch["fps"] for link in _chains(np.asarray(fps), max_bits)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    links = groups.select("fps").mapInPandas(compared, "a long, b long")
    if sizes.where(F.col("n") > COMPARED_GROUP).isEmpty():
        return links.distinct()

    def midpoints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flips = np.array(
            [sum(bits) for k in range(max_bits // 2 + 1) for bits in combinations([1 << i for i in range(64)], k)],
            dtype=np.uint64,
        ).astype(np.int64)
        for batch in batches:
            for at in range(0, len(batch), 256):
                fps = batch["fp"].to_numpy()[at:at + 256]
                yield pd.DataFrame({"middle": (fps[:, None] ^ flips).ravel(), "fp": np.repeat(fps, len(flips))})

    large = shared.where(F.col("n") > COMPARED_GROUP).select("fp").distinct()
    met = large.mapInPandas(midpoints, "middle long, fp long").groupBy("middle").agg(F.collect_list("fp").alias("fps"))
    stars = met.where(F.size("fps") > 1).select(F.array_min("fps").alias("a"), F.explode("fps").alias("b"))
    return links.union(stars.where("a <> b")).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, _row, fp, _group, component_id): ``_row`` names a row's id and text, ``_group`` its component."""
    marked = saved(docs.select(
        "doc_id", _row_key().alias("_row"), fingerprint(text_or_empty(), shingle_words).alias("fp")
    ))
    firsts = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("first")))
    joined = connected_components(close_fingerprints(firsts, max_bits))
    members = firsts.join(joined, firsts.fp == joined.node).select("fp", "root", "first")
    least = members.groupBy("root").agg(F.min("first").alias("least"))
    linked = members.join(least, "root").select("fp", "root", "least")
    classes = firsts.join(linked, "fp", "left").select(
        "fp",
        F.coalesce("root", "fp").alias("_group"),
        F.when(F.col("root").isNull(), F.col("first")).otherwise(F.col("least")).alias("component_id"),
    )
    return marked.join(classes, "fp")


def _row_key() -> Column:
    return F.xxhash64("doc_id", text_or_empty())


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked if their fingerprints differ in at most ``max_bits``
    bits, and ``component_id`` is the least doc_id that links lead to, the row's own
    included. Null and empty texts have fingerprint zero and are linked like any
    other. Null ids are never the least; a component of null ids only has a null
    component_id. An empty table gives an empty result.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row of ``docs`` for each component of near duplicates: the one with the least doc_id.

    Null ids come last. Rows with equal ids and texts count as copies of one
    row; of equal ids with different texts the least text hash decides. All
    columns pass through.
    """
    grouped = _grouped(docs, shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    stay = grouped.groupBy("_group").agg(first.alias("first")).select("first._row")
    row = unused(docs, "_row")
    kept = docs.withColumn(row, _row_key()).join(stay.toDF(row), row).dropDuplicates([row])
    return kept.select(docs.columns)
