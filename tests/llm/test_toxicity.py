"""The letter models against Kneser-Ney probabilities worked out from their definition. All texts are made up."""

import math
import random
from collections import Counter, defaultdict

import numpy as np

from billfold.llm import toxicity
from billfold.llm.toxicity import DISCOUNT, ORDER

START, END = "\x02" * (ORDER - 1), "\x03"


def runs_of(word: str) -> list[str]:
    padded = START + word + END
    return [padded[i:i + ORDER] for i in range(len(word) + 1)]


def define_models(words: list[tuple[str, int]]):
    """The probability of the last letter of a run in a class, by the definition and without tables."""
    counts = {label: Counter(r for w, x in words if x == label for r in runs_of(w)) for label in (0, 1)}
    types = {ORDER - 1: Counter(r[1:] for r in set(counts[0]) | set(counts[1]))}
    for size in range(ORDER - 2, 0, -1):
        types[size] = Counter(r[1:] for r in types[size + 1])
    following = {size: defaultdict(list) for size in types}
    for size, found in types.items():
        for run, n in found.items():
            following[size][run[:-1]].append(n)

    def shared(run: str) -> float:
        size, own = len(run), types[len(run)][run]
        after = following[size][run[:-1]]
        if size == 1:
            return own / sum(after)
        if not after:
            return shared(run[1:])
        return (max(own - DISCOUNT, 0) + DISCOUNT * len(after) * shared(run[1:])) / sum(after)

    def probability(run: str, label: int) -> float:
        after = [n for r, n in counts[label].items() if r[:-1] == run[:-1]]
        if not after:
            return shared(run[1:])
        return (max(counts[label][run] - DISCOUNT, 0) + DISCOUNT * len(after) * shared(run[1:])) / sum(after)

    return probability


def test_word_values_equal_the_definition(spark):
    rng = random.Random(8)
    known = ["".join(rng.choices("abcé", k=rng.randrange(1, 9))) for _ in range(40)]
    words = [(w, rng.randrange(2)) for w in known for _ in range(rng.randrange(1, 5))]
    counted = Counter(words)
    rows = [(w, counted[w, 1], counted[w, 0]) for w in set(known)]
    told = toxicity._letter_values(spark.createDataFrame(rows, "word string, toxic long, ordinary long")).toPandas().sort_values("hash")
    model = toxicity.Model(told["hash"].to_numpy(), told["value"].to_numpy(), np.zeros(4))
    probability = define_models(words)
    # Known words, and others whose letters were not seen in that order.
    asked = known + ["".join(rng.choices("abcé", k=rng.randrange(1, 9))) for _ in range(60)]
    expected = [sum(math.log(probability(r, 1) / probability(r, 0)) for r in runs_of(w)) for w in asked]
    assert np.allclose(toxicity.word_values(asked, model), expected)
    assert np.isnan(model.of(toxicity._hashes([r for w in asked for r in runs_of(w)]))).any()


def test_variants_of_known_expressions_are_found(spark):
    rng = random.Random(9)
    plain = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(60)]
    rows = [(" ".join(rng.choices(plain, k=12)) + (" zzurgloth" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(300)]
    model = toxicity.fit(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, label int"))
    texts = [(0, " ".join(plain[:12])), (1, " ".join(plain[:12]) + " zzurglothic"), (2, None), (3, ""), (4, "zzurgloth")]
    found = {r.doc_id: r.toxicity for r in toxicity.score(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert found[1] > 0.5 > found[0] and found[4] > 0.5 and found[2] == found[3] < 0.5


def test_without_labels_every_text_scores_alike(spark):
    model = toxicity.fit(spark.createDataFrame([], "text string, label int"))
    scored = toxicity.score(spark.createDataFrame([("a",), ("",)], "text string"), model).collect()
    assert len({r.toxicity for r in scored}) == 1
