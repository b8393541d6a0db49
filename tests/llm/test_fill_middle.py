"""Fill-in-the-middle cuts against a plain version, and the way back."""

import hashlib
import random
import re

import pytest

from billfold.llm import fill_middle

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_cut(key, text: str) -> tuple:
    """(units, form, prefix_chars, middle_chars, output) by splitting the whole text."""
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = UNITS.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_equal_a_plain_version_and_can_be_undone(spark):
    rng = random.Random(5)
    # Made-up texts, among them marks cut short at the edges of a text.
    texts = [None, "", " ", "\n\n", "word", " two  words ", "has <P> in it", "<S", "P>", "<", ">a <", "é 🙂 x y\r\n"]
    texts += ["".join(rng.choices("ab é🙂 \n\t<PSM>", k=rng.randrange(60))) for _ in range(150)]
    texts += ["".join(rng.choices("abcé🙂 \n", k=20_000)) for _ in range(4)] + ["x" * 50_000, " " * 50_000] * 3
    rows = [(i, t, "other", 7) for i, t in enumerate(texts)] + [(None, "no key at all", None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, _cut int")
    cut = fill_middle.fill_in_middle(docs)
    assert cut.columns == ["doc_id", "text", "form", "_cut", "units", "prefix_chars", "middle_chars", "output"]
    found = cut.withColumn("back", fill_middle.restored(cut.output, cut.form)).collect()
    assert len(found) == len(rows)
    assert {r.form for r in found} == {"plain", "spm", "psm"}
    for r in found:
        text = r.text or ""
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_cut(r.doc_id, text)
        assert r.back == text
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1, 2, 3, 7, 64])
def test_every_cut_is_found_whatever_the_blocks(block):
    for text in ("", "a", " a", "a ", "één 🙂🙂  drie\nvier  ", "  ", "a b c d e f g h i j k"):
        blocks = fill_middle.Blocks(text, block)
        units = UNITS.findall(text)
        assert blocks.units == len(units)
        assert [blocks.chars_before(k) for k in range(len(units) + 1)] == [len("".join(units[:k])) for k in range(len(units) + 1)]
