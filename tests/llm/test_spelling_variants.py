"""Near words and their forms against a comparison of all pairs."""

import random
from collections import Counter

from aeroframe.llm import spelling_variants as variants
from aeroframe.llm.spelling_variants import decompose, rarest_apart, spelling_variants


def _near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def _words():
    """Made-up words over few letters, many of them one edit apart, with uneven counts."""
    rng = random.Random(2)
    counts = Counter({"".join(rng.choice("abàé") for _ in range(rng.randint(4, 9))): rng.randint(1, 30) for _ in range(700)})
    counts.update({"aaaaa": 100, "aaaaaa": 50, "aaaaaaa": 20, "aaaaaaaa": 9, "bbbbbbb": 2, "ababa" * 40: 3, "ababa" * 40 + "b": 7})
    return counts


def test_variants_match_a_comparison_of_all_pairs(documents, monkeypatch):
    counts = _words()
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    texts = [None, "", "12 345", "ABÉàx", *(f"{w.upper() if w.isascii() else w}, " * n for w, n in counts.items())]
    expected = {}
    for word, n in words.items():
        near = sorted((-words[v], v) for v in words if abs(len(v) - len(word)) < 2 and _near(word, v))
        form = (near[0][1], -near[0][0]) if near and -near[0][0] >= 2 * n else (None, None)
        expected[word] = (n, len(near), *form)
    for share in (variants.FREQUENT_SHARE, 40):
        monkeypatch.setattr(variants, "FREQUENT_SHARE", share)
        rows = {r["word"]: r for r in spelling_variants(documents(texts)).collect()}
        assert {w: (r["n"], r["n_near"], r["form"], r["form_n"]) for w, r in rows.items()} == expected
        for word, row in rows.items():
            while expected[word][2]:
                word = expected[word][2]
            assert row["root"] == word


def test_grams_grow_until_they_are_rare():
    assert decompose("abcab", {}) == ["<a", "ab", "bc", "ca", "ab", "b>"]
    frequent = {"ab": 9, "abc": 8, "b>": 7, "<a": 6}
    grams = decompose("abcab", frequent)
    assert grams == ["<ab", "abca", "bc", "ca", "ab>", "b>"]
    assert rarest_apart(grams, frequent) == (0, 3)


def test_empty_table(documents):
    assert spelling_variants(documents([])).count() == 0
