"""Mined phrases against counting every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from billfold.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_all(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            p for q in candidates for size in range(2, len(q)) for i in range(len(q) - size + 1)
            if f[q] >= f[p := q[i:i + size]]
        }
        rows = []
        for p in candidates - inside:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


def made_up_rows() -> list[tuple]:
    """Invented texts: few words, so that many phrases repeat, with odd ones among them."""
    rng = random.Random(11)
    words = ["a", "B", "b", "cé", "É", "é", "new", "york", "city", "x y", " ", "-", "new york city", "one two three four five six"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "!"]
    rows = [
        (rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(80))))
        for _ in range(120)
    ]
    return rows + [("en", None), ("en", ""), ("fr", " . "), ("de", "alone"), *[("en", "same text again and again")] * 12]


@pytest.mark.parametrize(("gathered", "hot"), [(3_000_000, 1), (50, 10), (1, 1000)])
def test_phrases_equal_counting_every_phrase(spark, monkeypatch, gathered, hot):
    monkeypatch.setattr(collocations, "GATHERED", gathered)
    monkeypatch.setattr(collocations, "HOT_SHARE", hot)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], "lang string, text string, n int, phrase string")
    for least, top in ((5, 2000), (10, 4)):
        found = collocations.mine_phrases(docs, least, top).collect()
        assert {tuple(r) for r in found} == count_all(rows, least, top)
        assert len(found) == len(set(found))


def test_no_texts_have_no_phrases(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_long_texts_are_split_at_ends_of_pieces(monkeypatch):
    text = "One two, three\nfour five six. " * 20
    whole = list(collocations._parts(text))
    assert len(whole) == 1
    monkeypatch.setattr(collocations, "PART_BYTES", 10)
    parts = list(collocations._parts(text))
    assert len(parts) > 20 and sum(parts, []) == whole[0]
