"""Text quality by positive-unlabelled learning.

Good texts are known, bad ones are not: the unlabelled web holds both. The
classifier minimises the non-negative unbiased risk: the loss of good texts
taken as bad, plus what unlabelled texts lose when taken as bad beyond the
share that good texts among them account for, which may never count below zero.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from billfold.llm.frames import saved, text_or_empty

#: Good texts that the classifier is fitted on at most (a sample bound for labelled rows).
SAMPLE_ROWS = 20_000
#: Groups of texts with nearly equal features that stand for all unlabelled texts, about so many at most.
GROUPS = 20_000
#: How finely features are told apart; the finest that makes no more than GROUPS groups is used.
STEPS_PER_UNIT = (256, 128, 64, 32, 16, 8, 4, 2, 1)
#: The share of good texts if no labels tell it.
PRIOR = 0.8
STEPS = 3000
RATE = 0.02
DECAY = 1e-4

_marks = re.compile(r"[^\w\s.,;:'\"()?!-]").findall
_ends = re.compile(r"[!?*#$%&=~^+|<>]{2,}(?=\s|\Z)").findall


@dataclass
class Model:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def features(text: str) -> list[float]:
    """What the shape of a text tells of its quality, whatever its language; all but the first are shares."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * 10
    size = sum(map(len, words))
    counts = Counter(words)
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False))
    expected = min(1.0, 30 / n)  # a long text repeats common words
    return [
        np.log1p(n) / 10,
        repeats / n,
        max(0.0, max(counts.values()) / n - 0.1 - expected),
        sum(map(str.isupper, words)) / n if n > 1 else 0.0,
        min(1.0, len(_marks(text)) / n),
        len(_ends(text)) / n,
        sum(not any(map(str.isalnum, w)) for w in counts.elements()) / n if _marks(text) else 0.0,
        sum(map(str.isdigit, text)) / size,
        min(1.0, max(0.0, size / n - 9) / 10),
        1 - len(counts) / n if n > 20 else 0.0,
    ]


def _features_of(df: DataFrame) -> DataFrame:
    @pandas_udf("array<double>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([features(x) for x in texts], dtype=object)

    return df.withColumn("_features", found(text_or_empty()))


def _sampled(df: DataFrame) -> np.ndarray:
    """Features of at most SAMPLE_ROWS texts, chosen by hash over the whole table."""
    n = df.count()
    part = df if n <= SAMPLE_ROWS else df.where(
        F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) < int(1e6 * SAMPLE_ROWS / n))
    rows = _features_of(part.limit(2 * SAMPLE_ROWS)).select("_features").toPandas()["_features"].tolist()
    return _expand(np.array(rows, dtype=float).reshape(len(rows), len(features(""))))


def _summary(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The features of all texts of ``df``, as the means of groups with nearly equal ones, and each group's share of the texts."""
    width = len(features(""))
    roots = [F.sqrt(F.col("_features")[i]) for i in range(width)]
    rows = saved(_features_of(df).select("_features"))

    def group(steps: int) -> Column:
        return F.xxhash64(*(F.round(root * steps) for root in roots))

    sizes = rows.agg(*(F.approx_count_distinct(group(steps)) for steps in STEPS_PER_UNIT)).first()
    steps = next((s for s, n in zip(STEPS_PER_UNIT, sizes, strict=True) if n <= GROUPS), STEPS_PER_UNIT[-1])
    found = rows.groupBy(group(steps)).agg(
        F.count("*").alias("n"), F.array(*(F.avg(F.col("_features")[i]) for i in range(width)), *(F.avg(r) for r in roots)).alias("means"))
    found = found.select("n", "means").toPandas()
    counts = found["n"].to_numpy(dtype=float)
    return np.array(found["means"].tolist(), dtype=float).reshape(len(found), 2 * width), counts / max(1.0, counts.sum())


def _expand(x: np.ndarray) -> np.ndarray:
    """Features and their square roots, which part small shares from none."""
    return np.hstack([x, np.sqrt(x)])


def fit_risk(
    good: np.ndarray, unlabelled: np.ndarray, share: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, scale and weights (bias first) that minimise the non-negative risk under the logistic loss.

    ``share`` is the part of all unlabelled texts that each row of ``unlabelled`` stands for.
    """
    centre = (good.mean(axis=0) + share @ unlabelled) / 2
    scale = np.sqrt((((good - centre) ** 2).mean(axis=0) + share @ (unlabelled - centre) ** 2) / 2) + 1e-3
    p, u = (np.column_stack([np.ones(len(x)), (x - centre) / scale]) for x in (good, unlabelled))
    weights = np.zeros(p.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def as_good(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))

    for step in range(1, STEPS + 1):
        good_p, good_u = as_good(p), as_good(u)
        # Loss of taking a text as bad is -log(1 - as_good); its slope is as_good.
        bad_risk = -share @ np.log1p(-np.minimum(good_u, 1 - 1e-12)) + prior * np.log1p(
            -np.minimum(good_p, 1 - 1e-12)).mean()
        slope_bad = u.T @ (share * good_u) - prior * (p.T @ good_p) / len(p)
        slope = prior * (p.T @ (good_p - 1)) / len(p) + slope_bad if bad_risk >= 0 else -slope_bad
        slope = slope + DECAY * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights = weights - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return centre, scale, weights


def fit(labelled: DataFrame, unlabelled: DataFrame) -> Model:
    """A model from the good texts of ``labelled`` (text, label; 1 is good) and ``unlabelled`` (text).

    Of the good texts a sample of SAMPLE_ROWS is used, of the unlabelled ones all.
    The class prior is the share of good labels. Null labels are ignored.
    Without good or unlabelled texts every text scores the prior.
    """
    counts = labelled.agg(F.count("label"), F.sum("label")).first()
    prior = (counts[1] or 0) / counts[0] if counts[0] else PRIOR
    prior = min(max(prior, 0.01), 0.99)
    good = _sampled(labelled.where("label = 1").select("text"))
    web, share = _summary(unlabelled.select("text"))
    if not len(good) or not len(web):
        width = 2 * len(features(""))
        return Model(np.zeros(width), np.ones(width), np.array([np.log(prior / (1 - prior)), *np.zeros(width)]))
    return Model(*fit_risk(good, web, share, prior))


def score(df: DataFrame, model: Model) -> DataFrame:
    """Add ``quality`` (0 to 1, higher is better) to ``df`` (text, ...).

    Null texts count as empty. An existing column of that name is replaced;
    others pass through.
    """

    @pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        x = _expand(np.array([features(t) for t in texts], dtype=float).reshape(len(texts), len(features(""))))
        total = model.weights[0] + ((x - model.centre) / model.scale) @ model.weights[1:]
        return pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return df.withColumn("quality", scored(text_or_empty()))
