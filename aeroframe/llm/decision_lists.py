"""Quality rules for documents, learned as a decision list over text statistics.

``text_statistics`` computes the statistics with DataFrame functions alone.
``learn_rules`` fits an ordered list of threshold conjunctions by sequential
covering: a rule grows one condition at a time while that raises its information
gain over bad documents, is pruned on rows held back from growing, and the rows it
covers leave before the next rule is learned.  ``first_match`` turns the list into
one Spark conditional expression, so applying it costs no more than a projection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.columns import BLANK, WORD, let, words
from aeroframe.llm.storage import stored

#: Words in a window when looking for repetition inside one text.
REPEAT_WINDOW = 5

#: What rules may test, as ratios that do not depend on the length of the text.
FEATURES: dict[str, str] = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "digits_per_char": "n_digits / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        x = values[self.feature]
        return x > self.threshold if self.above else x <= self.threshold

    def column(self) -> Column:
        x = F.col(self.feature)
        return x > F.lit(self.threshold) if self.above else x <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _repeated_words(tokens: Column) -> Column:
    """Words covered by windows of ``REPEAT_WINDOW`` words that occur at least twice in ``tokens``."""
    k = REPEAT_WINDOW

    def covered(grams: Column) -> Column:
        # Sorting (hash, position) brings equal windows together; the rest works on the positions
        # of the repeated ones, in order.
        pairs = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        twice = let(
            pairs,
            lambda p: F.filter(
                p,
                lambda x, j: (x["g"] == F.get(p, j + 1)["g"])
                | F.coalesce(x["g"] == F.get(p, j - 1)["g"], F.lit(False)),
            ),
        )
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        steps = let(
            starts,
            lambda s: F.transform(
                s, lambda a, j: F.least(F.lit(k), F.coalesce(F.get(s, j + 1) - a, F.lit(k)))
            ),
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    windows = let(
        tokens,
        lambda w: F.when(
            F.size(w) > k,
            F.transform(
                F.sequence(F.lit(0), F.size(w) - k),
                lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(k))),
            ),
        ).otherwise(F.array().cast("array<long>")),
    )
    return let(
        windows,
        lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(
            F.lit(0).cast("long")
        ),
    )


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the statistics that rules are made of.

    Null and empty texts have 0 everywhere.  Columns other than the two named are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    from_tokens = let(
        words(F.col(text_col)),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")),
    )
    from_lines = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    raw = docs.select(
        F.col(id_col),
        F.inline(F.array(F.struct(
            from_tokens.alias("t"),
            from_lines.alias("l"),
            (F.length(text) - count(BLANK)).alias("word_chars"),
            count(r"[#*$%&|<>]").alias("n_symbols"),
            count(r"!").alias("n_exclamations"),
            count(r"\p{Lu}").alias("n_capitals"),
            count(r"\p{Nd}").alias("n_digits"),
        ))),
    )
    return raw.select(id_col, "t.*", "l.*", *raw.columns[3:])


def with_features(statistics: DataFrame) -> DataFrame:
    return statistics.withColumns(
        {name: F.expr(sql).cast("double") for name, sql in FEATURES.items() if name != sql}
    )


def _best_condition(values, bad, inside, thresholds, precision_before):
    """The condition that gains most information on bad rows among ``inside``."""
    best, best_gain = None, 0.0
    before = math.log2(max(precision_before, 1e-9))
    for feature, cuts in thresholds.items():
        x = values[feature][inside]
        place = np.searchsorted(cuts, x, side="left")  # x <= cuts[j] exactly when place <= j
        n = np.cumsum(np.bincount(place, minlength=len(cuts) + 1))
        p = np.cumsum(np.bincount(place, weights=bad[inside], minlength=len(cuts) + 1))
        for above in (False, True):
            hits = (p[-1] - p if above else p)[:-1]
            covered = (n[-1] - n if above else n)[:-1]
            gain = hits * (np.log2(np.maximum(hits, 1e-9) / np.maximum(covered, 1)) - before)
            if len(gain) and gain.max() > best_gain + 1e-9:
                # Of the cuts that are about as good, the one that rejects the fewest rows.
                near = np.flatnonzero(gain >= 0.97 * gain.max())
                j = int(near[-1] if above else near[0])
                best, best_gain = Condition(feature, above, float(cuts[j])), float(gain.max())
    return best


def _covered(rule: Sequence[Condition], values: dict[str, np.ndarray], n: int) -> np.ndarray:
    inside = np.ones(n, bool)
    for condition in rule:
        inside &= condition.holds(values)
    return inside


def _pruned(rule: list[Condition], values, labels, held) -> list[Condition]:
    """The leading conditions of ``rule`` that do best on held-back rows, as few as possible."""

    def worth(n: int) -> float:
        hit = _covered(rule[:n], values, len(labels)) & held
        return 2 * labels[hit].mean() - 1 if hit.any() else -1.0

    return rule[: max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))]


def learn_rules(
    labelled: DataFrame,
    bad: str = "bad",
    features: Sequence[str] = tuple(FEATURES),
    sample_rows: int = 20_000,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_precision: float = 0.9,
    min_covered: int = 5,
) -> list[Rule]:
    """Ordered rules that pick out rows whose ``bad`` column is true.

    The fit uses at most ``sample_rows`` rows of ``labelled``, those with the smallest hash of
    their features, so reruns agree.  Rows with a null label are ignored.  A rule is kept if at
    least ``min_precision`` of the held-back rows it covers (a third of the sample) are bad.  No
    labelled rows, or none that are bad, give no rules.
    """
    labelled = labelled.where(F.col(bad).isNotNull())
    # Twice the wanted share of all hashes is enough; without this limit, every task would send a whole sample.
    share = min(2 * sample_rows / max(labelled.count(), 1), 1.0)
    chosen = F.xxhash64(*features)
    rows = (
        labelled.where(chosen <= F.lit(min(int(share * 2**64) - 2**63, 2**63 - 1)))
        .select(*features, F.col(bad).cast("double").alias("_bad"))
        .orderBy(chosen, "_bad")
        .limit(sample_rows)
        .collect()
    )
    *columns, labels = np.array(rows, dtype=float).reshape(-1, len(features) + 1).T
    values = dict(zip(features, columns))
    held = np.arange(len(rows)) % 3 == 2
    left = np.ones(len(rows), bool)
    thresholds = {f: np.unique(np.quantile(v, np.linspace(0, 1, 257))) for f, v in values.items() if len(v)}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        inside = left & ~held
        rule: list[Condition] = []
        while len(rule) < max_conditions and labels[inside].sum() >= min_covered:
            precision = labels[inside].mean()
            if precision == 1:
                break
            condition = _best_condition(values, labels, inside, thresholds, precision)
            if condition is None:
                break
            rule.append(condition)
            inside &= condition.holds(values)
        if not rule:
            break

        rule = _pruned(rule, values, labels, left & held)
        hit = _covered(rule, values, len(rows)) & left
        tested = hit & held
        if hit.sum() < min_covered or not tested.any() or labels[tested].mean() < min_precision:
            break
        rules.append(tuple(rule))
        left &= ~hit
    return rules


def first_match(rules: Sequence[Rule]) -> Column:
    """The text of the first rule that holds for a row, null where none does."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column()
        found = F.when(test, F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 10,
    max_repeated_percent: int = 20,
    **learning,
) -> DataFrame:
    """Statistics and verdict per document, with rules learned from ``labels`` (id, ``quality`` 0 or 1).

    ``base_failed`` marks texts with under ``min_words`` words or more than
    ``max_repeated_percent`` percent of repeated words; ``rule`` names the learned rule that
    rejects the document; ``kept`` is true where neither applies.  A null text fails the base
    test.  The statistics are stored once in the session's shared folder, so texts are read once.
    """
    statistics = with_features(stored(text_statistics(docs, id_col, text_col), "text-statistics"))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )
    statistics = statistics.withColumn("base_failed", base_failed)
    marks = labels.where(F.col("quality").isNotNull()).select(
        F.col(id_col), (F.col("quality") == 0).alias("bad")
    )
    rules = learn_rules(statistics.where(~F.col("base_failed")).join(marks, id_col), **learning)
    return statistics.withColumn("rule", first_match(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )
