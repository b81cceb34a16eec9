"""Duplicate passages, lines and documents against plain Python versions."""

import itertools
import random

from pyspark.sql import functions as F

from aeroframe.llm import jaccard_join
from aeroframe.llm.jaccard_join import near_duplicates
from aeroframe.llm.line_runs import drop_repeated_lines
from aeroframe.llm.repeated_windows import remove_repeated


def _texts():
    """Made-up texts: random words, exact and near copies, shared passages, odd cases."""
    rng = random.Random(7)
    word = lambda: rng.choice("abcdefghij") * rng.randint(1, 4) + rng.choice("xyz")
    base = [[word() for _ in range(60)] for _ in range(12)]
    near = []
    for words in base[:4]:
        for _ in range(4):
            copy = list(words)
            copy[rng.randrange(60)] = word() + "q"
            near.append(copy)
    shared = base[5][10:50]
    mixed = [[word() for _ in range(30)] + shared + [word() for _ in range(30)] for _ in range(3)]
    texts = [" ".join(w) for w in base + near + mixed]
    return texts + [texts[0], texts[0].upper(), None, "", " \n\t ", "one two", "One  two", "a " * 400, "é\x0bü x"]


def test_repeated_passages_match_brute_force(documents):
    texts = _texts()
    words = [(t or "").encode().split() for t in texts]
    seen = {}
    for d, w in enumerate(words):
        for i in range(len(w) - 9):
            seen.setdefault(tuple(w[i : i + 10]), []).append((d, i))
    removed = [set() for _ in words]
    for places in seen.values():
        for d, i in places if len(places) > 1 else ():
            removed[d] |= set(range(i, i + 10))
    for row in remove_repeated(documents(texts), window=10).collect():
        own = words[row["doc_id"]]
        assert (row["n_words"], row["n_removed"]) == (len(own), len(removed[row["doc_id"]]))
        assert row["kept"].encode() == b" ".join(w for i, w in enumerate(own) if i not in removed[row["doc_id"]])


def test_near_duplicates_match_brute_force(documents):
    texts = _texts()
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    words = [(t or "").encode().translate(lower).split() for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in words]
    least = list(range(len(sets)))
    for _ in sets:
        for a, b in itertools.combinations(range(len(sets)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(texts)).collect()}
    assert found == {i: (len(s), least[i]) for i, s in enumerate(sets)}
    assert len(set(least)) < len(least)


def test_large_groups_are_compared_in_parts(documents, monkeypatch):
    """Parts of a few documents give the same groups as one part, also where pivots connect only some."""
    rng = random.Random(11)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for start in (0, 0, 0, 30):  # most are copies of one text, others share most of their words with it
        for _ in range(40):
            copy = base[start:] + [f"s{start}x{i}" for i in range(start)]
            copy[rng.randrange(120)] = f"q{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    for n in range(0, 60, 4):  # a chain, each text linked to its neighbours only
        texts.append(" ".join([f"c{i}" for i in range(n, n + 60)]))
    whole = sorted(map(tuple, near_duplicates(documents(texts)).collect()))
    monkeypatch.setattr(jaccard_join, "PART_DOCUMENTS", 6)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 2)
    assert sorted(map(tuple, near_duplicates(documents(texts)).collect())) == whole
    assert len({component for *_, component in whole}) == 3


def test_later_runs_of_lines_go_and_short_repeats_stay(documents):
    texts = ["a\nb\nc\nlicence", "x\na\n\nb\nc\ny", "licence\nz", None, "", "a\nb\nq"]
    rows = {r["doc_id"]: r for r in drop_repeated_lines(documents(texts)).collect()}
    assert [rows[i]["text"] for i in range(6)] == ["a\nb\nc\nlicence", "x\ny", "licence\nz", None, "", "a\nb\nq"]
    assert rows[1]["n_removed"] == 4
    assert rows[0].asDict().keys() == {"doc_id", "text", "source", "removed", "n_lines", "n_removed"}


def test_two_lines_with_many_words_are_a_run(documents):
    first, second = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 15), ("b", 25)))
    short = " ".join(second.split()[1:])
    texts = [f"{first}\n\n{second}\nx", f"y\n{first}\n\n{second}\nz", f"{first}\n{short}", f"{first}\n{short}\nq"]
    rows = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents(texts)).collect()}
    assert rows == {0: texts[0], 1: "y\nz", 2: texts[2], 3: texts[3]}


def test_lines_that_alternate_keep_their_first_run(documents):
    texts = ["a\na\na\na", "x\ny\nx\ny\nx\nend", "b\nb\nb\nb\nb\nb\nc", "q\nx\ny\nx\nz"]
    table = documents(texts).withColumn("n_lines", F.lit("old")).withColumn("n_removed", F.lit(None))
    rows = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in drop_repeated_lines(table).collect()}
    assert rows == {0: (texts[0], 4, 0), 1: (texts[1], 6, 0), 2: ("b\nb\nb\nc", 7, 3), 3: ("q\nz", 5, 3)}


def test_empty_tables(documents):
    for job in (remove_repeated, near_duplicates, drop_repeated_lines):
        assert job(documents([])).count() == 0
