"""Repeated byte strings against a plain count of every string."""

import random
import tracemalloc

import pytest

from aeroframe.llm import suffix_arrays
from aeroframe.llm.suffix_arrays import remove_repeated_bytes, sorted_suffixes


def _texts():
    """Made-up texts: copies, shared passages in different surroundings, long runs, zero bytes, nulls."""
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choice("abcdé") for _ in range(rng.randint(2, 7))) for _ in range(n))
    passage, other = words(30), words(15)
    texts = [words(5 * i) + passage + words(3 * i) for i in range(6)]
    texts += [words(4) + other + words(9) + passage[:70] + other, texts[2], texts[2] + "x", words(200)]
    texts += ["a" * 500, "b" + "a" * 70, "ab" * 80, "\x00" * 90, "\x00\x01" * 45, "x" * 49, "y" * 50, "z" * 51]
    return texts + [None, "", "  \n", passage.upper()]


def _expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d, text in enumerate(data):
        for i in range(len(text) - length + 1):
            seen.setdefault(text[i : i + length], []).append((d, i))
    gone = [set() for _ in data]
    for places in seen.values():
        for d, i in places if len(places) > 1 else ():
            gone[d].update(range(i, i + length))
    return data, gone


def test_suffixes_come_in_order():
    rng = random.Random(1)
    for _ in range(200):
        texts = ["".join(rng.choice("ab\x00\x01\xff") for _ in range(rng.randint(12, 40))) for _ in range(3)]
        joined, order = sorted_suffixes(texts, [len(t) - 9 for t in texts], 10)
        places = [i for i in range(len(joined)) if any(b <= i < b + len(t) - 9 for b, t in _begins(texts))]
        assert sorted(order) == places
        assert [joined[p : p + 10] for p in order] == sorted(joined[p : p + 10] for p in places)


def test_sorting_needs_little_more_room_than_the_text():
    text = "".join(random.Random(2).choices("abcdefgh ", k=200_000))
    tracemalloc.start()
    try:
        sorted_suffixes([text], [len(text) - 399], 400)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100 * len(text)


def _begins(texts):
    at = 0
    for text in texts:
        yield at, text
        at += len(text) + 2


@pytest.mark.parametrize("part_bytes", [suffix_arrays.PART_BYTES, 2000, 0])
def test_repeated_strings_match_brute_force(documents, monkeypatch, part_bytes):
    """Also where a key has more text than one task may sort."""
    monkeypatch.setattr(suffix_arrays, "PART_BYTES", part_bytes or 1)
    texts = _texts()
    data, gone = _expected(texts, 50)
    rows = {r["doc_id"]: r for r in remove_repeated_bytes(documents(texts), length=50).collect()}
    assert len(rows) == len(texts)
    for d, text in enumerate(data):
        assert (rows[d]["n_bytes"], rows[d]["n_removed"]) == (len(text), len(gone[d]))
        assert rows[d]["kept"] == bytes(b for i, b in enumerate(text) if i not in gone[d])
        assert len(rows[d]["removed"]) == sum(i - 1 not in gone[d] for i in gone[d])


def test_empty_table(documents):
    assert remove_repeated_bytes(documents([])).count() == 0
