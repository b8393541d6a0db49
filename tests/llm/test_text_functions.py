"""Per-text functions against plain brute-force versions."""

import os
import random
import re
import unicodedata

import numpy as np
import pytest
import tiktoken
import xxhash

from billfold.llm import bpe, personal_data, sharding, simhash, winnowing

SPACES = "".join(c for c in map(chr, range(0x3100)) if c.isspace() or c in "\x85᠎​﻿")
ODD = ["", " ", "\n", "a", "  a  b ", "é" * 40, "🙂🙂 a🙂", "don't we'll I'M", "12 345,6", "a" * 700, " " * 300 + "x", SPACES,
       "x́ ǅ ⅷ ²", "\x1c\x1d a\x1e\x1fb"]


def random_texts(count: int, letters: str, longest: int = 60) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(letters, k=rng.randrange(longest))) for _ in range(count)]


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken")) as lines:
        return bpe.parse_vocabulary(lines)


def encoded(vocabulary: bpe.Vocabulary, text: str) -> bytes:
    return next(vocabulary.encode([text]))


def test_token_ids_equal_tiktoken(ranks):
    vocabulary = bpe.Vocabulary(ranks)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for text in ODD + random_texts(400, "abcdeé ñ.\n'st12  the") + random_texts(50, "".join(map(chr, range(33, 2500)))):
        ids = np.frombuffer(encoded(vocabulary, text), dtype="<u4").tolist()
        assert ids == known.encode_ordinary(text), repr(text)
        assert vocabulary.decode(encoded(vocabulary, text)) == text.encode()


def test_every_character_is_split_alike(ranks):
    vocabulary = bpe.Vocabulary(ranks)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def differs(codes: list[int]) -> bool:
        text = "".join(f"a{chr(c)}1{chr(c)} {chr(c)}" for c in codes)
        return np.frombuffer(encoded(vocabulary, text), dtype="<u4").tolist() != known.encode_ordinary(text)

    # The two libraries may know different versions of Unicode; characters assigned in both must agree.
    codes = [c for c in range(0x20000) if unicodedata.category(chr(c)) not in ("Cn", "Cs")]
    blocks = [codes[i:i + 200] for i in range(0, len(codes), 200)]
    assert not [hex(c) for block in blocks if differs(block) for c in block if differs([c])]


def brute_spans(text: str) -> list[tuple[str, int, int]]:
    """The definition: leftmost non-overlapping matches of a kind, then validation."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(x) for x in re.sub("[ -]", "", m[0])]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 16 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_personal_data_equals_plain_matching():
    # Invented data throughout; the card numbers are published test numbers.
    texts = ODD + ["mail a.b@c.de, x@y a@b.c@d.ef", "é 4111 1111 1111 1111 +1 (499) 555-6503", "1.2.3.4.5.6.7.8 256.1.1.1 0255.1.1.1",
                   "🙂 10.0.0.1 5555-5555-5555-4444", "+1 +2 (33) 444-5555 ++4912345678."]
    texts += random_texts(4000, "a@.1+ -") + random_texts(4000, "019. -+(") + random_texts(3000, "0123456789 -", 80)
    base = 0
    for text in texts:
        spans = [s for s in personal_data.find_spans(text) if s[0] in personal_data.BASE_KINDS]
        assert spans == brute_spans(text), repr(text)
        base += len(spans)
    assert base > 500


def test_added_kinds():
    # A made-up address and the example account number of the standard.
    spans = personal_data.find_spans("see https://a.example/x?y=1. IBAN: GB82 WEST 1234 5698 7654 32, IBAN GB00 WEST 1234 5698 7654 32")
    assert [s[0] for s in spans] == ["url", "iban"] and spans[0] == ("url", 4, 27)


def test_very_long_runs_take_linear_time():
    for text in ("a" * 1_000_000, "1" * 1_000_000, "+1" + " " * 1_000_000, "a@" * 300_000, "1." * 300_000):
        assert [s for s in personal_data.find_spans(text) if s[0] in ("email", "phone", "card")] == []


def brute_fingerprint(text: str, size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_equals_its_definition(monkeypatch):
    texts = ODD + random_texts(300, "aBcÉ d\t\n\x0b\x1f  ", 200)
    assert [simhash.fingerprint_of(x) for x in texts] == [brute_fingerprint(x) for x in texts]
    monkeypatch.setattr(simhash, "_HASHES_AT_ONCE", 7)
    assert [simhash.fingerprint_of(x) for x in texts] == [brute_fingerprint(x) for x in texts]


def brute_marks(hashes: list[int]) -> list[int]:
    """Positions of the least hash of every window, the rightmost on ties."""
    size = min(winnowing.WINDOW, len(hashes))
    windows = range(len(hashes) - size + 1)
    return sorted({max(range(i, i + size), key=lambda j: (-hashes[j], j)) for i in windows})


def test_winnowing_marks(monkeypatch):
    texts = [x for x in ODD + random_texts(200, "ab", 300) + random_texts(50, "abcdefgh é", 900) if x]
    whole = [winnowing.marks(x) for x in texts]
    for text, (hashes, places) in zip(texts, whole, strict=True):
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        points = np.concatenate([points, np.zeros(max(0, winnowing.GRAM - len(points)), np.uint32)])
        every = winnowing._gram_hashes(points).tolist()
        assert places.tolist() == brute_marks(every), text
        assert hashes.tolist() == [every[i] for i in places]
    monkeypatch.setattr(winnowing, "BLOCK", 40)
    for text, (hashes, places) in zip(texts, whole, strict=True):
        again = winnowing.marks(text)
        assert again[0].tolist() == hashes.tolist() and again[1].tolist() == places.tolist()


def test_shared_passages_share_a_mark():
    rng = random.Random(1)
    passage = "".join(rng.choices("abcdefghij ", k=winnowing.GRAM + winnowing.WINDOW - 1))
    for _ in range(50):
        a, b = ("".join(rng.choices("klmnop ", k=rng.randrange(200))) for _ in range(2))
        assert np.intersect1d(winnowing.marks(a + passage + b)[0], winnowing.marks(b + passage + a)[0]).size


def test_permutation_is_a_bijection_with_an_inverse():
    for n in (1, 2, 3, 4, 5, 63, 64, 65, 1000, 4097):
        numbers = np.arange(n)
        places = sharding.permute(numbers, n, seed=5)
        assert sorted(places.tolist()) == numbers.tolist()
        assert sharding.permute(places, n, seed=5, inverse=True).tolist() == numbers.tolist()
    assert sharding.permute(np.arange(1000), 1000, 5).tolist() != sharding.permute(np.arange(1000), 1000, 6).tolist()
