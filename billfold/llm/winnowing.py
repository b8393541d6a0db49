"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points is hashed with a rolling hash, and in every
window of ``WINDOW`` neighbouring hashes the smallest is marked, the rightmost
on ties. Two texts that share a passage of ``GRAM + WINDOW - 1`` code points
therefore share a mark, wherever the passage stands, and each mark keeps its
position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from billfold.llm.frames import text_or_empty
from billfold.operators.skew import unused

GRAM = 16
WINDOW = 32
BLOCK = 1 << 20  # code points hashed at a time, so that memory stays bounded for any text
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64
_LOW = _U(0xFFFFFFFF)


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[_U(1)], np.full(count - 1, _U(_BASE))]), dtype=np.uint64)


_POWERS = _powers(GRAM)


def _gram_hashes(points: np.ndarray) -> np.ndarray:
    """32-bit hashes of all runs of GRAM code points, by doubling the run length."""
    run, size = points.astype(np.uint64) + _U(1), 1
    while size < GRAM:
        run = run[:-size] * _POWERS[size] + run[size:]
        size *= 2
    run ^= run >> _U(29)
    run *= _U(0xBF58476D1CE4E5B9)
    return run >> _U(32)


def marks(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (uint32) and positions of the marks of ``text``, in text order.

    A text shorter than one gram has one mark, the hash of the whole text; an
    empty text has none. A text with fewer hashes than a window is one window.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(points):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    if len(points) < GRAM:
        points = np.concatenate([points, np.zeros(GRAM - len(points), np.uint32)])
    found = []
    for start in range(0, len(points), BLOCK):
        part = points[start:start + BLOCK + GRAM + WINDOW - 2]
        if start and len(part) < GRAM + WINDOW - 1:
            break
        hashes = _gram_hashes(part)
        # Hash above, reversed position below: the minimum is the rightmost smallest hash.
        least = (hashes << _U(32)) | (_LOW - np.arange(len(hashes), dtype=np.uint64))
        left = min(WINDOW, len(least)) - 1
        step = 1
        while left:
            step = min(step, left)
            least = np.minimum(least[:-step], least[step:])
            left -= step
            step *= 2
        least = least[np.concatenate([[True], least[1:] != least[:-1]])]
        found.append((least >> _U(32), (_LOW - (least & _LOW)).astype(np.int64) + start))
    hashes, places = (np.concatenate(x) for x in zip(*found, strict=True))
    fresh = np.concatenate([[True], places[1:] != places[:-1]])
    return hashes[fresh].astype(np.uint32), places[fresh]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared distinct marks over all distinct marks; two texts without marks are alike."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def as_text(hashes: np.ndarray) -> str:
    """The marks as eight hexadecimal digits each, in text order."""
    return hashes.astype(">u4").tobytes().hex()


def fingerprints(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``marks`` (array of long) and ``mark_positions`` (array of long) of every text.

    Null texts count as empty and have no marks. Existing columns of these names
    are replaced; other columns pass through.
    """

    @pandas_udf("struct<marks: array<long>, positions: array<long>>")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = [marks(x or "") for x in texts]
        return pd.DataFrame({"marks": [h.astype(np.int64) for h, _ in rows], "positions": [p for _, p in rows]})

    both = unused(df, "_found")
    return (
        df.withColumn(both, found(text))
        .withColumns({"marks": F.col(both).marks, "mark_positions": F.col(both).positions})
        .drop(both)
    )


def _meeting_next(df: DataFrame) -> DataFrame:
    """Rows (doc_id, text) dealt so that every row meets its successor in descending doc_id.

    Texts are shuffled once, by ranges of doc_id. Within a range rows come in
    descending order, followed by a guest: the first row of the next range
    (after the last range, of the first). Null ids come last; equal ids are
    ordered by a hash of the text. Ranges follow approximate quantiles of doc_id.
    """
    spark = df.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = df.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or [0]
    cuts = F.lit(sorted(set(cuts), reverse=True))
    rows = df.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.when(F.col("doc_id").isNull(), F.size(cuts) + 1)
        .otherwise(F.size(F.filter(cuts, lambda cut: cut > F.col("doc_id")))).alias("_range"),
        F.xxhash64("doc_id", text_or_empty()).alias("_hash"),
    )
    # The first row of each range, at most ``ranges`` in all.
    first = F.max(F.struct(F.col("doc_id").isNotNull(), "doc_id", "_hash"))
    heads = sorted((r[0], r[1]["_hash"]) for r in rows.groupBy("_range").agg(first).collect())
    guests = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    guests = spark.createDataFrame(guests, "_hash long, _visits int")
    homes = F.array_compact(F.array(F.struct("_range", F.lit(False).alias("_guest")), F.when(
        F.col("_visits").isNotNull(), F.struct(F.col("_visits").alias("_range"), F.lit(True).alias("_guest")))))
    return (
        rows.join(F.broadcast(guests), "_hash", "left")
        .select("doc_id", "text", "_hash", F.inline(homes))
        .repartition("_range")
        .sortWithinPartitions("_range", "_guest", F.desc_nulls_last("doc_id"), F.desc("_hash"))
        .select("_range", "_guest", "doc_id", "text")
    )


def fingerprint_drift(df: DataFrame) -> DataFrame:
    """How much of each document's fingerprint survives when its last third is overwritten.

    The last floor(n/3) code points of a text are replaced by as many from the
    start of the next document in descending doc_id order (the first follows the
    last). Returns per row of ``df``: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (marks as hexadecimal digits, in text order), near_edited
    and near_next (likeness to the edited and to the next text, 0 to 1). Null
    texts count as empty; an empty table gives an empty result.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    if df.isEmpty():
        return df.sparkSession.createDataFrame([], schema)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for in_range, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = marks(text)[0]
                if before and before[0] == in_range and not before[1]:
                    _, _, old_id, old, old_marks = before
                    moved = len(old) // 3
                    edited = old[:len(old) - moved] + text[:moved]
                    new_marks = marks(edited)[0]
                    rows.append((
                        old_id, len(old), hashlib.sha256(edited.encode()).hexdigest(), as_text(old_marks),
                        as_text(new_marks), likeness(old_marks, new_marks), likeness(old_marks, own),
                    ))
                before = in_range, guest, doc_id, text, own
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    return _meeting_next(df).mapInArrow(compared, schema)
