"""Removal of repeated lines, near copies included.

Two lines are near copies if few word edits part them: one for every
BLOCK_WORDS words of the shorter line, less one. Cut into as many segments as
edits are allowed plus one, such lines share at least one run of BLOCK_WORDS
words, wherever words were put in or left out. So every run of every line is
looked up. Neighbouring runs mostly share their key: the lesser hash of the run
without its last word and without its first. Lines with a common key are
verified by banded edit distance over words.

Short lines follow the same rule: below two segments no edit is allowed, and
only equal lines are copies. Everything is built of DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm.frames import saved, sized, text_or_empty
from billfold.operators.skew import unused

#: Words of a segment. A line may differ in one word for each segment but one, so near copies agree in over 0.8 of their words.
BLOCK_WORDS = 5
#: Word edits allowed at most, however long the lines are.
MOST_EDITS = 50
#: Rows of line hashes (a few numbers each) sent to every executor at most.
SENT_ROWS = 1_000_000
#: Lines under one key that one task compares with the others under it.
COMPARED_LINES = 10_000
#: Numbers of 64 bits in the sketch of a line's words.
SKETCH = 4


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, row, pos, line) of all lines that may be dropped; ``row`` names a document by id and text.

    Lines without a letter or digit, such as blank ones, rules and closing brackets, shape a text and stay.
    """
    return docs.select(
        "doc_id", F.xxhash64("doc_id", text_or_empty()).alias("row"),
        F.posexplode(F.split(text_or_empty(), "\n")).alias("pos", "line"),
    ).where(F.col("line").rlike(r"[\p{L}\p{N}]"))


def _runs(lines: DataFrame) -> DataFrame:
    """(hash, key): keys of all runs of BLOCK_WORDS words in the lines between which edits are allowed."""
    def joined(runs: DataFrame, apart: int, join: Callable[[Column, Column], Column]) -> DataFrame:
        size = F.size("keys") - apart
        return runs.select("hash", F.zip_with(F.slice("keys", 1, size), F.slice("keys", apart + 1, size), join).alias("keys"))

    runs = (
        lines.select(F.xxhash64("line").alias("hash"), F.split("line", " ").alias("words"))
        .where(F.size("words") >= 2 * BLOCK_WORDS)
        .select("hash", F.transform("words", lambda word: F.xxhash64(word)).alias("keys"))
    )
    covered = 1
    while covered < BLOCK_WORDS - 1:
        apart = min(covered, BLOCK_WORDS - 1 - covered)
        runs, covered = joined(runs, apart, lambda a, b: F.xxhash64(a, b)), covered + apart
    keys = joined(runs, 1, lambda a, b: F.least(a, b)).select("hash", F.explode(F.array_distinct("keys")).alias("key"))
    # There are about as many keys as words, so each is kept to 40 bits; a chance match only costs a comparison.
    return keys.select("hash", F.shiftrightunsigned("key", 24).alias("key"))


def _letter_per_word() -> Column:
    """``line`` with each word as one of a million code points, so that edit distance counts words."""
    point = F.transform(F.split("line", " "), lambda word: F.lpad(
        F.hex(F.pmod(F.xxhash64(word), F.lit(1 << 20)) + (1 << 16)), 8, "0"))
    return F.decode(F.unhex(F.array_join(point, "")), "UTF-32")


def _place() -> Column:
    """Where a line stands; the least place comes first."""
    return F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "pos")


def _sketch(hashes: str) -> Column:
    """SKETCH numbers whose bits tell which word hashes are there an odd number of times; an edit changes two bits at most."""
    def flipped(seen: Column, word: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(word, 8), F.lit(64)).cast("int"))
        return seen.bitwiseXOR(bit)

    def bits(number: int) -> Column:
        chosen = F.filter(hashes, lambda word: F.pmod(word, F.lit(SKETCH)) == number)
        return F.aggregate(chosen, F.lit(0).cast("long"), flipped).alias(f"bits{number}")

    return F.struct(*(bits(number) for number in range(SKETCH)))


def _edits(size: Column, other_size: Column) -> Column:
    """Word edits allowed between lines of these sizes."""
    return F.least(F.floor(F.least(size, other_size) / BLOCK_WORDS) - 1, F.lit(MOST_EDITS)).cast("int")


def _may_copy(line: Column, other: Column) -> Column:
    """Whether ``line`` comes after ``other`` and their sizes and sketches allow a near copy."""
    edits = _edits(line.size, other.size)
    changed = sum(F.bit_count(line.sketch[f"bits{n}"].bitwiseXOR(other.sketch[f"bits{n}"])) for n in range(SKETCH))
    return (other.first < line.first) & (F.abs(line.size - other.size) <= edits) & (changed <= 2 * edits)


def _near(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """(hash): the lines of ``pairs`` (hash, other) that are near copies of the other line."""
    pairs = saved(pairs.distinct())
    needed = saved(pairs.select("hash").union(pairs.select("other")).distinct())
    texts = lines.select(F.xxhash64("line").alias("hash"), "line").join(sized(needed, SENT_ROWS), "hash").dropDuplicates(["hash"])
    words = saved(texts.select("hash", _letter_per_word().alias("words")))
    return (
        pairs.join(words, "hash").join(words.toDF("other", "other_words"), "other")
        .withColumn("edits", _edits(F.char_length("words"), F.char_length("other_words")))
        .where("levenshtein(words, other_words, edits) >= 0").select("hash").distinct()
    )


def _near_copies(lines: DataFrame) -> DataFrame:
    """(hash): the ``lines`` that are near copies of a line that comes before them."""
    # Without the condition only the join would add it, and the runs would be shuffled twice.
    runs = _runs(lines).where(F.col("key").isNotNull()).repartition("key")
    # Of keys with the same lines one is enough.
    shared = runs.groupBy("key").agg(
        F.count("*").alias("n"), F.min("hash").alias("a"), F.max("hash").alias("b"),
        F.sum(F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))).alias("all"),
    ).where("a <> b").groupBy("n", "a", "b", "all").agg(F.min("key").alias("key")).select("key", "n")
    members = saved(runs.join(shared.hint("shuffle_hash"), "key").distinct())
    known = saved(
        # Sketched before the join, so that it never shuffles the lines themselves.
        lines.select(
            F.xxhash64("line").alias("hash"), _place().alias("place"),
            F.transform(F.split("line", " "), lambda word: F.xxhash64(word)).alias("words"))
        .select("hash", "place", F.size("words").alias("size"), _sketch("words").alias("sketch"))
        .join(sized(saved(members.select("hash").distinct()), SENT_ROWS), "hash")
        .groupBy("hash", "size", "sketch").agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    )
    members = members.join(known.select("hash", F.struct("first", "copies", "hash", "size", "sketch").alias("line")), "hash")

    # Most copies are near the earliest or the commonest line with their key; only the others are compared with the rest.
    leaders = members.groupBy("key").agg(
        F.min_by("line", F.struct("line.first", "line.hash")).alias("earliest"),
        F.max_by("line", F.struct("line.copies", "line.hash")).alias("commonest"))
    led = members.join(leaders, "key").select("line", F.explode(F.array("earliest", "commonest")).alias("other"))
    led = led.where(_may_copy(F.col("line"), F.col("other"))).select("line.hash", F.col("other.hash").alias("other"))
    found = saved(_near(led, lines))
    late = members.where("n > 2").join(sized(found, SENT_ROWS), "hash", "left_anti")
    parts = F.ceil(F.col("n") / COMPARED_LINES)
    late = saved(late.select("key", F.pmod("hash", parts).alias("part"), "line"))
    early = members.join(late.select("key").distinct(), "key", "left_semi").select(
        "key", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), F.col("line").alias("other"))
    rest = late.join(early, ["key", "part"]).where(_may_copy(F.col("line"), F.col("other")))
    return found.union(_near(rest.select("line.hash", F.col("other.hash").alias("other")), lines))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(row, drop): for documents with lines to drop the positions of those lines, from 0."""
    lines = _lines(docs)
    near = saved(_near_copies(lines))
    equal = lines.groupBy(F.xxhash64("line").alias("hash")).agg(
        F.min(_place()).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = saved(
        equal.join(sized(near, SENT_ROWS), "hash", "left_anti")
        .select("hash", F.col("first.row").alias("kept_row"), F.col("first.pos").alias("kept_pos"))
        .union(near.select("hash", F.lit(None), F.lit(None)))
    )
    return (
        lines.select("row", "pos", F.xxhash64("line").alias("hash")).join(sized(repeated, SENT_ROWS), "hash")
        .where("kept_row is null or row <> kept_row or pos <> kept_pos")
        .groupBy("row").agg(F.collect_set("pos").alias("drop"))
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with repeated lines removed, and ``dropped_lines`` (int) added.

    Of equal lines the first stays: that of the least doc_id (null ids last),
    then of the earliest position. A line goes everywhere if it is a near copy of
    another that comes first. Near copies differ by at most one word for every
    BLOCK_WORDS words, less one, and MOST_EDITS in all, wherever those words stand.
    Words are what single spaces part. A document may lose all its text but never its row; null texts
    stay null. Rows with equal ids and texts are treated alike. Other columns
    pass through.
    """
    row, drop, lines = (unused(docs, name) for name in ("_row", "_drop", "_lines"))
    kept = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop))
    return (
        docs.withColumn(row, F.xxhash64("doc_id", text_or_empty()))
        .join(repeated_lines(docs).toDF(row, drop), row, "left")
        .withColumn(lines, F.when(F.col(drop).isNotNull(), F.split("text", "\n")))
        .withColumn("text", F.when(F.col(drop).isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")))
        .withColumn("dropped_lines", F.coalesce(F.array_size(drop), F.lit(0)))
        .select(*(c for c in docs.columns if c != "dropped_lines"), "dropped_lines")
    )
