"""Toxicity by class-conditional Kneser-Ney models.

Words are sequences of letters, and each class of texts, toxic and ordinary,
has a Kneser-Ney model of the next letter after the last ``ORDER - 1``. Both
classes back off to the same lower orders, whose counts come from all labelled
texts: an expression too rare to tell the classes apart adds nothing, and a
variant of a known one is judged by the letters they share.

A text is compared in passages of ``PASSAGE`` words: the toxic less the ordinary
log-likelihood, by the length of the passage. One insult in a long text shows
in its own passage, which an average over the whole would hide.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from billfold.llm.frames import saved, text_or_empty
from billfold.llm.logistic import fit_logistic, sigmoid
from billfold.operators.skew import unused

ORDER = 6
DISCOUNT = 0.75
PASSAGE = 8
#: Labelled texts of either class whose features fit the final scale (a sample bound).
SCALE_ROWS = 20_000
#: Words whose value a task remembers; beyond it the memory starts anew.
MEMORY_WORDS = 500_000
_PAD, _END = "\x02", "\x03"
_words = re.compile(r"[^\W_]+").findall


@dataclass
class Model:
    """Log-likelihood differences by the hash of a letter run, and the weights of the scale.

    A run of ORDER letters tells what its last letter says after the others, a
    shorter one, a context, what any other letter says there: the classes then share the
    lower order and differ in how much they leave to it. Hashes are sorted. A run takes 12 bytes, and
    as letters soon have followed each other in most ways that occur, their number
    grows ever slower than the texts.
    """

    hashes: np.ndarray
    values: np.ndarray
    weights: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The values of ``hashes``, NaN for unknown ones."""
        if not len(self.hashes):
            return np.full(len(hashes), np.nan)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.values[at], np.nan)


def _runs(words: DataFrame) -> DataFrame:
    """(run, toxic, ordinary): how often each run of ORDER letters ends at a letter of a word."""
    padded = F.concat(F.lit(_PAD * (ORDER - 1)), "word", F.lit(_END))
    starts = F.sequence(F.lit(1), F.char_length("word") + 1)
    return (
        words.select("toxic", "ordinary", padded.alias("padded"), F.explode(starts).alias("at"))
        .groupBy(F.substring("padded", F.col("at"), F.lit(ORDER)).alias("run"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )


def _shared_probability(runs: DataFrame) -> DataFrame:
    """(run, p): the probability of the last of ORDER - 1 letters after the others, for all classes together.

    Kneser-Ney counts a lower-order run by the different letters it follows, not by its occurrences.
    """
    counts = {ORDER - 1: runs.groupBy(F.substring("run", 2, ORDER - 1).alias("run")).agg(F.count("*").alias("n"))}
    for size in range(ORDER - 2, 0, -1):
        counts[size] = counts[size + 1].groupBy(F.substring("run", 2, size).alias("run")).agg(F.count("*").alias("n"))
    total = counts[1].agg(F.sum("n")).first()[0] or 1
    shared = counts[1].select("run", (F.col("n") / total).alias("p"))
    for size in range(2, ORDER):
        context = Window.partitionBy(F.substring("run", 1, size - 1))
        lower = shared.select(F.col("run").alias("shorter"), "p")
        own = counts[size].withColumns({"total": F.sum("n").over(context), "types": F.count("*").over(context)})
        shared = own.join(lower, F.substring(own.run, 2, size - 1) == lower.shorter).select(
            "run", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("types") * F.col("p")) / F.col("total")).alias("p"))
    return shared


def _letter_values(words: DataFrame) -> DataFrame:
    """(hash, value) of every run in ``words`` (word, toxic, ordinary) and of every context."""
    runs = saved(_runs(words))
    shared = _shared_probability(runs).withColumnRenamed("run", "shorter")
    context = F.substring("run", 1, ORDER - 1)
    window = Window.partitionBy(context)
    sums = {}
    for kind in ("toxic", "ordinary"):
        sums[f"{kind}_total"] = F.sum(kind).over(window)
        sums[f"{kind}_types"] = F.count_if(F.col(kind) > 0).over(window)
    known = saved(runs.withColumns(sums))

    def rest(kind: str) -> Column:
        """What a class leaves to the shared lower order after a context."""
        total = F.col(f"{kind}_total")
        return F.when(total > 0, DISCOUNT * F.col(f"{kind}_types") / total).otherwise(1.0)

    def probability(kind: str) -> Column:
        seen = F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"{kind}_total"), F.lit(1))
        return seen + rest(kind) * F.col("p")

    runs = known.join(shared, F.substring("run", 2, ORDER - 1) == shared.shorter).select(
        F.xxhash64("run").alias("hash"), F.log(probability("toxic") / probability("ordinary")).alias("value"))
    contexts = known.groupBy(context.alias("context")).agg(*(F.first(name).alias(name) for name in sums))
    others = contexts.select(F.xxhash64("context").alias("hash"), F.log(rest("toxic") / rest("ordinary")).alias("value"))
    return runs.union(others)


def _hashes(texts: list[str]) -> np.ndarray:
    """Hashes as ``F.xxhash64`` gives them."""
    return np.array([xxhash.xxh64_intdigest(x.encode(), 42) for x in texts], dtype=np.uint64).view(np.int64)


def word_values(words: list[str], model: Model) -> np.ndarray:
    """The toxic less the ordinary log-likelihood of each word."""
    runs, sizes = [], []
    for word in words:
        padded = _PAD * (ORDER - 1) + word + _END
        runs += [padded[i:i + ORDER] for i in range(len(word) + 1)]
        sizes.append(len(word) + 1)
    values = model.of(_hashes(runs))
    unseen = np.flatnonzero(np.isnan(values))
    values[unseen] = np.nan_to_num(model.of(_hashes([runs[i][:-1] for i in unseen])))
    return np.add.reduceat(values, np.cumsum([0, *sizes[:-1]])) if words else values


_seen: dict[str, float] = {}
_seen_for: list[object] = [None]


def features(text: str, model: Model) -> tuple[float, float, float, float]:
    """The highest and the mean difference a word over the passages of ``text``, its highest word and the next three.

    One rare word may look toxic by chance, several different ones seldom do.
    """
    words = _words(text.lower())
    if not words:
        return 0.0, 0.0, 0.0, 0.0
    if _seen_for[0] is not model or len(_seen) > MEMORY_WORDS:
        _seen.clear()
        _seen_for[0] = model
    new = list(set(words).difference(_seen))
    _seen.update(zip(new, word_values(new, model).tolist(), strict=True))
    values = np.fromiter(map(_seen.__getitem__, words), dtype=np.float64, count=len(words))
    sums = np.concatenate([[0.0], np.cumsum(values)])
    size = min(PASSAGE, len(words))
    passages = (sums[size:] - sums[:-size]) / PASSAGE
    highest = np.zeros(4)
    different = np.sort([_seen[word] for word in set(words)])[:-5:-1]
    highest[:len(different)] = different
    return float(passages.max()), float(values.mean()), float(highest[0]), float(highest[1:].mean())


def fit(labelled: DataFrame) -> Model:
    """A model from ``labelled`` (text, label), where label 1 marks toxic texts.

    Four fifths of the texts, told apart by their hash, give the letter counts, of
    which none is left out; the rest set the scale of the score. Null texts and labels are
    ignored. Without texts of both classes every score is the share of toxic labels.
    """
    rows = labelled.where("text is not null and label is not null")
    counted = F.pmod(F.xxhash64("text"), F.lit(5)) != 0
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))).alias("word")
    words = rows.where(counted).select("label", word).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
    told = _letter_values(words).toArrow()
    hashes, values = told["hash"].to_numpy(), told["value"].to_numpy().astype(np.float32)
    order = np.argsort(hashes)
    model = Model(hashes[order], values[order], np.zeros(5))
    sample = _with_features(rows.where(~counted).limit(SCALE_ROWS), model, "features").select("label", "features").toPandas()
    model.weights = fit_logistic(np.array(sample["features"].tolist()).reshape(-1, 4), sample["label"].to_numpy())
    return model


def _with_features(df: DataFrame, model: Model, name: str) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("array<double>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([features(x, shared.value) for x in texts], dtype=object)

    return df.withColumn(name, found(text_or_empty()))


def score(df: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``df`` (text, ...).

    Null and empty texts score as texts without any known expression. An
    existing column of that name is replaced; others pass through.
    """
    bias, *weights = model.weights.tolist()
    name = unused(df, "_features")
    total = F.lit(bias)
    for i, weight in enumerate(weights):
        total = total + F.col(name)[i] * weight
    return _with_features(df, model, name).withColumn("toxicity", sigmoid(total)).drop(name)
