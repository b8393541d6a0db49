"""Benchmark questions found in documents, re-parameterised ones included.

Texts are brought into template form: numbers, names and units become typed
placeholders, a name of several words only one. Windows of template words, one from every word on, are hashed and
joined. A word that differs spoils no more windows than a window has words, so
a document that holds a question shares a known number of windows with it, all
at the same distance. Where it does, the two are laid side by side. They match
if nearly all template words agree and the placeholders are filled consistently:
one value of the question always becomes the same value of the document, though
two may become equal.
Everything is built of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm.frames import saved, sized, text_or_empty
from billfold.operators.skew import unused

#: Words of a window at most. Of three words, every question of six or more words that is held shares at least one.
WINDOW = 3
#: The share of a question's template words that a document must hold in place.
LEAST_SHARE = 0.8
#: Rows of question windows or of document hashes sent to every executor at most.
SENT_ROWS = 1_000_000

UNITS = (
    "mm|cm|m|km|inch|inches|ft|feet|yards?|miles?|mg|g|kg|tons?|tonnes?|lbs?|pounds?|ounces?|oz|ml|l|lit(?:er|re)s?"
    "|gallons?|s|secs?|seconds?|mins?|minutes?|h|hours?|days?|weeks?|months?|years?|km/h|mph|m/s|dollars?|euros?"
    "|cents?|usd|eur|percent|degrees?|hz|khz|mhz|ghz|w|kw|kwh|v|volts?|watts?|kb|mb|gb|tb"
)
_EDGE = r"[\p{L}\p{N}_]"
# Repeated groups are possessive: others take stack for every repeat, and a list of some thousand numbers would end the executor.
_NUMBER_END = rf"(?=(?:(?i:{UNITS}))?(?!{_EDGE}))"
_NUMBER = rf"\d(?<!{_EDGE}\d)\d*+(?:[.,:/]\d++{_NUMBER_END})*+{_NUMBER_END}"
_UNIT = rf"(?<=<num> ?)(?i:{UNITS})(?!{_EDGE})"
#: Stands for the spaces within a name of several words, which count as one word.
_TIE = "\u00a0"
#: Capitalised words that do not start a sentence.
_NAME = rf"(?<=[\p{{L}}\p{{N}},;] )\p{{Lu}}\p{{L}}*+(?:{_TIE}\p{{Lu}}\p{{L}}*+)*+"
_IN_NAME = r" (?=\p{Lu})(?<=[\p{L}\p{N},;] \p{Lu}\p{L}{0,30} )"


def _spaced(text: Column) -> Column:
    spaced = F.trim(F.regexp_replace(text, r"[\s\p{Z}]+", " "))
    return F.regexp_replace(spaced, _IN_NAME, _TIE)


def template(spaced: Column) -> Column:
    """The template form of a text whose words are parted by single spaces; it has as many words."""
    out = F.regexp_replace(spaced, _NAME, "<name>")
    out = F.regexp_replace(F.regexp_replace(out, _NUMBER, "<num>"), _UNIT, "<unit>")
    return F.lower(out)


def _row() -> Column:
    return F.xxhash64("doc_id", text_or_empty())


def _questions(benchmark: DataFrame) -> DataFrame:
    """(item_id, item_values, item_words): each question's words as written, in lower case, and in template form."""
    spaced = benchmark.where("text is not null").select("item_id", _spaced(F.col("text")).alias("spaced")).distinct()
    return spaced.where("spaced <> ''").select(
        "item_id", F.split(F.lower("spaced"), " ").alias("item_values"),
        F.split(template(F.col("spaced")), " ").alias("item_words"),
    )


def _windows(questions: DataFrame) -> DataFrame:
    """(item_id, offset, size, least, hash): the windows of each question, of ``size`` words.

    A document that holds LEAST_SHARE of the words in place shares ``least`` windows or more.
    """
    words = F.size("item_words")
    changed = words - F.ceil(words * LEAST_SHARE - 1e-9)
    size = F.when(words > 5, WINDOW).otherwise(F.least(words, F.lit(2)))
    window = F.array_join(F.slice("item_words", F.col("offset") + 1, F.col("size")), " ")
    return (
        questions.withColumn("size", size)
        .withColumn("least", words - F.col("size") + 1 - changed * F.col("size"))
        .select("item_id", "item_words", "size", "least", F.explode(F.sequence(F.lit(0), words - F.col("size"))).alias("offset"))
        .select("item_id", "offset", "size", "least", F.xxhash64(window).alias("hash"))
    )


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, row, item_id, first_word, share): where ``docs`` (doc_id, text) hold questions of ``benchmark``.

    ``benchmark`` is (item_id, text); ``row`` names a document by id and text,
    ``first_word`` counts words from 0, and ``share`` is the share of template words that agree.
    Questions of any length are found, except null and empty ones. Those without a
    plain word are found only with their own values. Equal rows of ``docs`` give one row.
    """
    questions = saved(_questions(benchmark))
    windows = saved(_windows(questions))
    text = template(_spaced(text_or_empty()))
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    from_every_word = F.array(*(
        F.regexp_extract_all(text, F.lit(rf"(?=(\S++(?: \S++){{{size - 1}}}))\S++ ?"), F.lit(1)) for size in sizes or [WINDOW]
    ))
    places = saved(
        docs.select(_row().alias("row"), F.explode(from_every_word).alias("found"))
        .select("row", F.posexplode("found").alias("nth", "words"))
        .select("row", "nth", F.xxhash64("words").alias("hash"))
        .join(sized(windows, SENT_ROWS), "hash")
        .groupBy("row", "item_id", (F.col("nth") - F.col("offset")).alias("first_word"))
        .agg(F.count("*").alias("shared"), F.min("least").alias("least"))
        .where("shared >= least").select("row", "item_id", "first_word")
    )
    rows = saved(places.select("row").distinct())
    texts = (
        docs.select("doc_id", _row().alias("row"), "text").join(sized(rows, SENT_ROWS), "row")
        .dropDuplicates(["row"]).withColumn("spaced", _spaced(F.col("text")))
        .select("doc_id", "row", F.split(F.lower("spaced"), " ").alias("values"),
                F.split(template(F.col("spaced")), " ").alias("words"))
    )
    return _matched(places.join(texts, "row").join(questions, "item_id"))


def _matched(pairs: DataFrame) -> DataFrame:
    """The pairs whose words agree when the question is laid on the document from ``first_word`` on."""
    def beside(at: Column) -> Column:
        return F.when(at + F.col("first_word") >= 0, at + F.col("first_word"))

    agreeing = F.filter(
        F.sequence(F.lit(0), F.size("item_words") - 1),
        lambda at: F.get("item_words", at) == F.get("words", beside(at)),
    )
    slots = F.transform(
        F.filter("agreeing", lambda at: F.get("item_words", at).contains("<")),
        lambda at: F.struct(F.get("item_values", at).alias("asked"), F.get("values", beside(at)).alias("found")),
    )
    fillings = F.size(F.array_distinct("slots"))
    telling = F.exists("item_words", lambda w: ~w.contains("<")) | F.forall("slots", lambda s: s.asked == s.found)
    before = F.array_join(F.slice("values", F.lit(1), F.greatest("first_word", F.lit(0))), " ")
    ties = F.char_length(before) - F.char_length(F.replace(before, F.lit(_TIE), F.lit("")))
    return (
        pairs.withColumn("agreeing", agreeing)
        .withColumn("share", F.size("agreeing") / F.size("item_words"))
        .where(F.col("share") >= LEAST_SHARE)
        .withColumn("slots", slots)
        .where(fillings == F.size(F.array_distinct("slots.asked")))
        .where(telling)
        .select("doc_id", "row", "item_id", (F.col("first_word") + ties).alias("first_word"), "share")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a question of ``benchmark``; null and empty texts stay."""
    found = saved(find_benchmark(docs, benchmark).select("row").distinct())
    row = unused(docs, "_row")
    return docs.withColumn(row, _row()).join(sized(found.toDF(row), SENT_ROWS), row, "left_anti").select(docs.columns)
