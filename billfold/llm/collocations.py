"""Phrases whose words belong together, mined with stripes.

A stripe belongs to a prefix, a sequence of words, and counts the words that
follow it. Tasks gather stripes of the texts they read, and Spark adds up equal
stripes word by word. Merged stripes tell all that is asked: a count is that of
the prefix extended by that word, the sum for a single word is that of the word
itself (what ends a piece or can't lead to a frequent phrase is counted under no
word), and the maximum tells whether a longer phrase covers the prefix.

A phrase is frequent only if all phrases in it are. So words are counted first,
then pairs of frequent words, then longer phrases of frequent pairs, and stripes
hold only what is frequent. Pairs and longer phrases are counted by short
hashes, which finds all frequent ones and some others. Tasks know them by
bitmaps of a fixed size. What passes by mistake is counted exactly in the
stripes and then found to be rare, so the result is exact at any size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold.llm.frames import saved, sized

LONGEST = 5
#: Log of the bitmaps' size in bits: 16 MB.
FILTER_BITS = 27
#: Words of text, and different words, that a task gathers before it hands on their counts.
GATHERED = 3_000_000
REMEMBERED = 400_000
#: Bytes of text that are split into words at once.
PART_BYTES = 1 << 20
#: Stripes of the words that make up a thousandth of all (HOT_SHARE) are cut into so many.
HOT_PARTS = 64
HOT_SHARE = 1000
#: Languages whose totals (two values each) are sent to every executor; more are joined by a shuffle.
MOST_LANGUAGES = 10_000
#: Bits of the hashes by which pairs and longer phrases are counted.
HASH_BITS = 40
_PAGE = 32768  # bits in a bitmap of Spark's bitmap functions
_ends = bytes.maketrans(b",;:!?\n\x0b\f\r", b"." * 9)
_END = b"."  # stands for the end of a piece; no word holds it


def _parts(text: str) -> Iterator[list[bytes]]:
    """The words of a text with an end after each piece; long texts in parts of whole pieces."""
    data = text.encode().lower().translate(_ends) + _END  # bytes lower only A to Z
    at = 0
    while at < len(data):
        end = data.find(_END, at + PART_BYTES) + 1 or len(data)
        yield data[at:end].replace(_END, b" . ").split()
        at = end


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            for words in _parts(text.as_py()):
                yield lang.as_py(), words


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, n): the counts of single words, the stripe of the empty prefix."""
    counts: dict[str, Counter[bytes]] = {}

    def rows(lang: str) -> pa.RecordBatch:
        found = counts.pop(lang)
        del found[_END]
        words = pa.array(list(found), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), words, pa.array(list(found.values()), pa.int64())], ["lang", "phrase", "n"])

    for lang, words in _texts(batches):
        counts.setdefault(lang, Counter()).update(words)
        if len(counts[lang]) >= REMEMBERED:
            yield rows(lang)
    for lang in list(counts):
        yield rows(lang)


@dataclass
class _Known:
    """What tasks know of frequent phrases: bitmaps of them by their number of words, and the few very common words.

    ``gathered`` is how many words of text they gather at most.
    """

    bitmaps: dict[int, np.ndarray]
    hot: set[tuple[str, bytes]]
    gathered: int


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class _Codes(dict):
    """Numbers for the frequent words of a language, from 1; others and ends are 0."""

    def __init__(self, lang: str, known: _Known):
        self.lang, self.known = lang, known
        self.names, self.hashes, self.hot = [b""], [0], [False]

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(self.lang.encode() + b"\t" + word, 42)
        at = value >> (64 - FILTER_BITS)
        code = 0
        if word != _END and self.known.bitmaps[1][at >> 3] >> (at & 7) & 1:
            code = len(self.names)
            self.names.append(word)
            self.hashes.append(value)
            self.hot.append((self.lang, word) in self.known.hot)
        self[word] = code
        return code


@dataclass
class _Gathered:
    """The texts of one language that a task has read since it last handed on stripes, as codes."""

    codes: _Codes
    texts: list[np.ndarray] = field(default_factory=list)
    size: int = 0

    def add(self, words: list[bytes]) -> None:
        self.texts.append(np.fromiter(map(self.codes.__getitem__, words), dtype=np.int64, count=len(words)))
        self.size += len(words)

    @property
    def full(self) -> bool:
        return self.size >= self.codes.known.gathered or len(self.codes) >= REMEMBERED

    def _coded(self) -> tuple[np.ndarray, np.ndarray]:
        code = np.concatenate([*self.texts, np.zeros(LONGEST, dtype=np.int64)])
        return code, np.array(self.codes.hashes, dtype=np.uint64)[code]

    def _longer(self, code: np.ndarray, value: np.ndarray, at: np.ndarray, phrase: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of the phrases at ``at`` may be frequent with the next word, and the hashes of those that may."""
        longer = (phrase << np.uint64(21) | phrase >> np.uint64(43)) ^ value[at + size]
        goes_on = code[at + size] > 0
        if size + 1 in self.codes.known.bitmaps:
            goes_on &= _holds(self.codes.known.bitmaps[size + 1], longer)
        return goes_on, longer[goes_on]

    def hashes(self, sizes: range, bucket_bits: int) -> Iterator[pa.RecordBatch]:
        """How often each hash of a phrase of these sizes occurs, a row for each bucket of hashes."""
        code, value = self._coded()
        at = np.flatnonzero(code)
        phrase, found = value[at], []
        for size in range(1, sizes[-1]):
            goes_on, phrase = self._longer(code, value, at, phrase, size)
            at = at[goes_on]
            if size + 1 in sizes:
                # Longer phrases than pairs must end with a frequent pair too.
                if size > 1:
                    last = self._longer(code, value, at + size - 1, value[at + size - 1], 1)[0]
                    at, phrase = at[last], phrase[last]
                found.append(phrase)
        hashes, counts = np.unique(np.concatenate(found) >> np.uint64(64 - HASH_BITS), return_counts=True)
        bucket = (hashes >> np.uint64(HASH_BITS - bucket_bits)).astype(np.int32)
        firsts = np.flatnonzero(np.diff(bucket, prepend=-1))
        offsets = pa.array(np.append(firsts, len(bucket)), pa.int32())
        yield pa.RecordBatch.from_arrays([
            pa.array(bucket[firsts]),
            pa.ListArray.from_arrays(offsets, pa.array(hashes.astype(np.uint32).view(np.int32))),
            pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
        ], ["bucket", "hashes", "counts"])

    def stripes(self) -> Iterator[pa.RecordBatch]:
        """The stripes of one to four words. After a single word, what makes no frequent phrase is counted under none."""
        code, value = self._coded()
        names = pa.array(self.codes.names, pa.binary()).cast(pa.string())
        prefix_names, hot = names, np.array(self.codes.hot)
        at = np.flatnonzero(code)
        prefix, phrase = code[at], value[at]
        for size in range(1, LONGEST):  # words in the prefix
            goes_on, phrase = self._longer(code, value, at, phrase, size)
            following = np.where(goes_on, code[at + size], 0)
            if size > 1:  # the stripe of a shorter prefix already tells how often this one occurs
                at, prefix, following = at[goes_on], prefix[goes_on], following[goes_on]
                goes_on = slice(None)
            entries, entry, counts = np.unique(prefix << 32 | following, return_inverse=True, return_counts=True)
            if not len(entries):
                return
            yield self._merged(prefix_names, hot, entries, counts, names)
            at, prefix = at[goes_on], entry[goes_on]
            prefix_names = pc.binary_join_element_wise(
                prefix_names.take(pa.array(entries >> 32)), names.take(pa.array(entries & 0xFFFFFFFF)), " ")
            hot = hot[entries >> 32]

    def _merged(self, prefix_names: pa.Array, hot: np.ndarray, entries: np.ndarray, counts: np.ndarray, names: pa.Array) -> pa.RecordBatch:
        """One row a stripe (or part of one): its prefix, its next words in one text, and their counts."""
        prefix, following = entries >> 32, entries & 0xFFFFFFFF
        part = np.where(hot[prefix], 1 + np.array(self.codes.hashes, dtype=np.uint64)[following] % HOT_PARTS, 0).astype(np.int64)
        if part.any():
            order = np.lexsort((part, prefix))
            prefix, following, part, counts = prefix[order], following[order], part[order], counts[order]
        firsts = np.flatnonzero(np.diff(prefix * (HOT_PARTS + 1) + part, prepend=-1))
        offsets = pa.array(np.append(firsts, len(prefix)), pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array([self.codes.lang] * len(firsts), pa.string()),
            prefix_names.take(pa.array(prefix[firsts])),
            pa.array(part[firsts], pa.int32()),
            pc.binary_join(pa.ListArray.from_arrays(offsets, names.take(pa.array(following))), " "),
            pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
        ], ["lang", "prefix", "part", "words", "counts"])


def _gather(texts: DataFrame, known: _Known, schema: str, told: Callable[[_Gathered], Iterator[pa.RecordBatch]]) -> DataFrame:
    """What ``told`` returns of all ``texts`` (lang, text), gathered by task and language."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[str, _Gathered] = {}
        for lang, words in _texts(batches):
            if lang not in gathered:
                gathered[lang] = _Gathered(_Codes(lang, shared.value))
            gathered[lang].add(words)
            if gathered[lang].full:
                yield from told(gathered.pop(lang))
        for rest in gathered.values():
            yield from told(rest)

    return texts.mapInArrow(gather, schema)


def _frequent_hashes(texts: DataFrame, known: _Known, sizes: range, least: int) -> np.ndarray:
    """The bitmap of phrases of these sizes that may occur ``least`` times; no other does."""
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(8, (4 * tasks).bit_length())  # of the bucket; the 32 lowest bits are in the arrays
    gathered = _gather(texts, known, "bucket int, hashes array<int>, counts array<int>", lambda g: g.hashes(sizes, bits))
    entry = F.inline(F.arrays_zip(F.col("hashes").alias("hash"), F.col("counts").alias("n")))
    found = (
        gathered.repartition("bucket").select("bucket", entry).groupBy("bucket", "hash").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
    )
    top = F.shiftleft(F.shiftright("bucket", bits - 8).cast("long"), 32)
    value = top.bitwiseOR(F.col("hash").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    return _bitmap(found, F.shiftright(value, HASH_BITS - FILTER_BITS))


def _stripes(texts: DataFrame, known: _Known, least: int) -> DataFrame:
    """(lang, prefix, next, n): the merged stripes of ``texts`` (lang, text); words below ``least`` are under null."""
    schema = "lang string, prefix string, part int, words string, counts array<int>"
    # Whole stripes are shuffled and added up word by word where they arrive.
    entry = F.inline(F.arrays_zip(F.split("words", " ").alias("next"), F.col("counts").alias("n")))
    merged = (
        _gather(texts, known, schema, _Gathered.stripes)
        .repartition("lang", "prefix", "part").select("lang", "prefix", "part", entry)
        .groupBy("lang", "prefix", "part", "next").agg(F.sum("n").alias("n"))
    )
    told = F.when((F.col("n") >= least) & (F.col("next") != ""), F.col("next"))
    return merged.groupBy("lang", "prefix", told.alias("next")).agg(F.sum("n").alias("n"))


def _bitmap(phrases: DataFrame, place: Column) -> np.ndarray:
    """The bitmap, as bytes, of ``place``, FILTER_BITS bits of each phrase's hash; its size doesn't depend on their number."""
    place = place + 1
    pages = phrases.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for page, found in pages.collect():
        bits[(page - 1) * _PAGE // 8: page * _PAGE // 8] = np.frombuffer(found, dtype=np.uint8)
    return bits


def _phrase(*columns: str) -> Column:
    return F.concat_ws(" ", *columns).alias("phrase")


def mine_phrases(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language: (lang, rank, phrase, a, l, r, n, score).

    Phrases have two to five words of one piece of text (pieces end at
    punctuation and line ends) and occur ``a >= least`` times. Cut in two, their
    parts occur l and r times among the n words of the language; the score is
    floor(1000 a n / (l r)) at the cut where it is lowest. Phrases that only occur
    within one longer phrase are left out.

    ``docs`` holds lang and text. Null languages count as ``und``, null texts as
    empty; repeated rows count each time. No text gives no rows. Texts are read
    whole, in parts, so their length doesn't matter. Other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    counted = texts.mapInArrow(_count_words, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    word = F.when(F.col("n") >= least, F.col("phrase"))  # the rest only counts towards the total
    words = saved(counted.groupBy("lang", word.alias("phrase")).agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent_words = words.where("phrase is not null")
    all_words = totals.agg(F.sum("total")).first()[0] or 0
    hot = frequent_words.where(F.col("n") * HOT_SHARE >= all_words).select("lang", "phrase").collect()
    value = F.xxhash64(F.concat("lang", F.lit("\t"), "phrase"))
    bitmaps = {1: _bitmap(frequent_words, F.shiftrightunsigned(value, 64 - FILTER_BITS))}
    known = _Known(bitmaps, {(r.lang, r.phrase.encode()) for r in hot}, GATHERED)
    bitmaps[2] = _frequent_hashes(texts, known, range(2, 3), least)
    longer = _frequent_hashes(texts, known, range(3, LONGEST + 1), least)
    bitmaps.update(dict.fromkeys(range(3, LONGEST + 1), longer))
    return _best(saved(_stripes(texts, known, least)), totals, least, top)


def _best(stripes: DataFrame, totals: DataFrame, least: int, top: int) -> DataFrame:
    """The phrases to return, from merged stripes (lang, prefix, next, n) and the words of each language."""
    followed = F.col("next").isNotNull()
    phrases = stripes.where(followed & (F.col("n") >= least)).select("lang", _phrase("prefix", "next"), F.col("n").alias("a"))
    single = stripes.where(~F.contains("prefix", F.lit(" "))).groupBy("lang", F.col("prefix").alias("phrase")).agg(F.sum("n").alias("a"))
    extended = stripes.where(followed).groupBy("lang", F.col("prefix").alias("phrase")).agg(F.max("n").alias("extended"))
    # A phrase never occurs more often than one within it, so only phrases longer by one word need be looked at.
    led = phrases.groupBy("lang", F.regexp_replace("phrase", "^[^ ]+ ", "").alias("phrase")).agg(F.max("a").alias("led"))
    whole = (
        phrases.join(led, ["lang", "phrase"], "left")
        .join(extended, ["lang", "phrase"], "left")
        .where(F.greatest(F.coalesce("led", F.lit(0)), F.coalesce("extended", F.lit(0))) < F.col("a"))
    )
    word = F.split("phrase", " ")
    cuts = whole.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(word) - 1)).alias("k")).select(
        "*",
        F.array_join(F.slice(word, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(word, F.col("k") + 1, F.size(word)), " ").alias("tail"),
    )
    parts = saved(phrases.union(single))
    scored = (
        cuts.join(parts.toDF("lang", "head", "l"), ["lang", "head"])
        .join(parts.toDF("lang", "tail", "r"), ["lang", "tail"])
        .join(sized(totals.withColumnRenamed("total", "n"), MOST_LANGUAGES), "lang")
        .withColumn("score", F.expr(
            "(cast(a as decimal(18, 0)) * cast(n as decimal(18, 0)) * 1000) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
