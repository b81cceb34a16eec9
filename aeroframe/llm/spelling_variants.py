"""Grouping the spellings of a word: each rare word points to a frequent one that differs by one letter.

Words within one edit of each other are found through an index of grams of varying length.  Grams
that are frequent in the vocabulary are not selective, so wherever one begins, a longer gram is taken,
until it is rare.  One edit can only affect the grams that contain its place, so of two grams without
a common place it affects one at most.  Each word chooses its two rarest such grams: the merged index
lists of both hold all its near words, and comparing the words decides.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.storage import stored

#: A run of letters of the Latin-1 range.
WORD = "[A-Za-zÀ-ÿ]+"
SHORTEST_GRAM, LONGEST_GRAM = 2, 5
#: A gram is frequent if it makes up one in this many; so at most this many of one length are.
FREQUENT_SHARE = 20_000
#: Different words that a task holds before it passes their counts on.
HELD_WORDS = 200_000

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(word: str) -> str:
    """``word`` with A to Z, and no other letters, lower-cased."""
    return word.lower() if word.isascii() else word.translate(_ASCII_LOWER)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each different ``word`` of the texts, A to Z lower-cased, and its number of occurrences ``n``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            lowered: Counter[str] = Counter()
            for word, n in held.items():
                lowered[lower_ascii(word)] += n
            held.clear()
            return pa.RecordBatch.from_pydict({"word": list(lowered), "n": list(lowered.values())})

        for batch in batches:
            for text in batch["text"]:
                held.update(re.findall(WORD, text.as_py() or ""))
                if len(held) >= HELD_WORDS:
                    yield passed_on()
        if held:
            yield passed_on()

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Counts of the grams that are frequent in a vocabulary: a few times ``FREQUENT_SHARE`` at most."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = [f"<{w}>" for w in batch["word"].to_pylist()]
            sizes = range(SHORTEST_GRAM, LONGEST_GRAM + 1)
            grams = Counter(m[p : p + n] for m in marked for n in sizes for p in range(len(m) - 1))
            yield pa.RecordBatch.from_pydict({"gram": list(grams), "n": list(grams.values())})

    limit = (words.agg(F.sum(F.length("word") + 1)).first()[0] or 0) / FREQUENT_SHARE
    counts = words.select("word").mapInArrow(count, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r["gram"]: r["n"] for r in counts.where(F.col("n") > limit).collect()}


def decompose(word: str, frequent: Mapping[str, int]) -> list[str]:
    """The gram that begins at each place of the marked word."""
    marked, grams = f"<{word}>", []
    for p in range(len(marked) - 1):
        size = SHORTEST_GRAM
        while size < LONGEST_GRAM and p + size < len(marked) and marked[p : p + size] in frequent:
            size += 1
        grams.append(marked[p : p + size])
    return grams


def rarest_apart(grams: list[str], frequent: Mapping[str, int]) -> tuple[int, int]:
    """The places of the two rarest grams of a word that have no place in common."""
    counts = [frequent.get(g, 0) for g in grams]
    # The rarest gram at each place or later.
    later = list(range(len(grams)))
    for p in reversed(later[:-1]):
        later[p] = min(p, later[p + 1], key=counts.__getitem__)
    pairs = ((p, later[p + len(g)]) for p, g in enumerate(grams) if p + len(g) < len(grams))
    return min(pairs, key=lambda pair: counts[pair[0]] + counts[pair[1]])


def letter_bits(word: str) -> int:
    """The letters of a word as a set of 63 bits; one edit changes two of them at most."""
    return reduce(or_, (1 << ord(c) % 63 for c in set(word)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` that differ by one inserted, deleted or replaced letter, in both directions.

    ``words`` holds different words of at least ``LONGEST_GRAM`` letters each, with ``n``, which comes along
    as ``n`` and ``near_n``.
    """
    frequent = frequent_grams(words)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                grams = decompose(word, frequent)
                asked = rarest_apart(grams, frequent)
                letters = letter_bits(word)
                rows += [(word, n, letters, len(word), gram, p, p in asked) for p, gram in enumerate(grams)]
            columns = ["word", "n", "letters", "size", "gram", "place", "asked"]
            yield pa.RecordBatch.from_pydict(dict(zip(columns, map(list, zip(*rows)))))

    grams = stored(words.mapInArrow(index, "word string, n bigint, letters bigint, size bigint, gram string, place bigint, asked boolean"), "word-grams")
    # A gram of a near word of equal length keeps its place; in one that is longer by a letter it may move on by one.
    shifts = F.array(*(F.struct(F.lit(a).cast("bigint").alias("longer"), F.lit(b).cast("bigint").alias("moved")) for a, b in ((0, 0), (1, 0), (1, 1))))
    # Lists go by the hash of gram, place and length of the word; comparing the words sorts out chance hits.
    asked = grams.where("asked").select("word", "n", "letters", "size", "gram", "place", F.inline(shifts))
    key = F.xxhash64("gram", F.col("size") + F.col("longer"), F.col("place") + F.col("moved"))
    asked = asked.select("word", "n", "letters", key.alias("key"))
    listed = grams.select(
        F.col("word").alias("near"),
        F.col("n").alias("near_n"),
        F.col("letters").alias("near_letters"),
        F.xxhash64("gram", "size", "place").alias("key"),
    )
    once = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2
    pairs = asked.join(listed, "key").where(alike & once & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def spelling_variants(docs: DataFrame, min_letters: int = LONGEST_GRAM, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """The words of all texts that have enough letters and occurrences, grouped by spelling.

    Returns ``word``, its occurrences ``n``, the number ``n_near`` of near words, ``form`` (the most frequent
    near word, the first in code-point order of several, if it occurs at least twice as often; else null),
    ``form_n``, and ``root``, where following the forms ends.  Null texts have no words.  Only ``text_col`` is
    read, so repeated ids and other columns do not matter.  ``min_letters`` is at least ``LONGEST_GRAM``.
    """
    if min_letters < LONGEST_GRAM:
        raise ValueError(f"words need at least {LONGEST_GRAM} letters")
    words = stored(count_words(docs, text_col).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    best = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    form_n = -F.col("best.rank")
    is_form = form_n >= 2 * F.col("n")
    forms = best.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, form_n).alias("form_n"))
    forms = stored(forms, "word-forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return words.join(forms, "word", "left").join(roots, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root")
    )


def _roots(links: DataFrame) -> DataFrame:
    """Where each chain of links ends.  Each round doubles the steps taken, and counts double at every step."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved"))
        moved = stored(moved, "word-roots")
        links = moved.drop("moved")
        if not moved.where("moved").head(1):
            return links
