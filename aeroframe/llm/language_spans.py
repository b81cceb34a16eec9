"""Language of words, spans and whole documents in mixed-language text.

A model holds the log-probability of character triples in each language it was shown, and
the scripts that each language is written in.  For every word, its script narrows the
candidate languages and its triples score them.  The Viterbi algorithm then picks the most
likely language of each word, a change of language costing a fixed penalty, so that single
odd words do not break a span.  All documents of a batch advance together, one word a step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: First code points of runs of scripts, and the script of each run: 0 none, 1 Latin, 2 Greek,
#: 3 Cyrillic, 4 Armenian and Georgian, 5 Hebrew, 6 Arabic, 7 Indic, 8 Thai and Lao, 9 Hangul,
#: 10 kana, 11 Han, 12 all others.
SCRIPT_RUNS = [
    (0x0000, 0), (0x0041, 1), (0x005B, 0), (0x0061, 1), (0x007B, 0), (0x00AA, 1), (0x00AB, 0),
    (0x00B5, 1), (0x00B6, 0), (0x00BA, 1), (0x00BB, 0), (0x00C0, 1), (0x0370, 2), (0x0400, 3),
    (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0900, 7), (0x0E00, 8), (0x0F00, 12), (0x10A0, 4),
    (0x1100, 9), (0x1200, 12), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x2C00, 12), (0x3000, 0),
    (0x3040, 10), (0x3100, 12), (0x3400, 11), (0xA000, 12), (0xAC00, 9), (0xD7B0, 12), (0xF900, 11),
    (0xFB00, 1), (0xFB1D, 5), (0xFB50, 6), (0xFE00, 0), (0xFE70, 6), (0xFF00, 0), (0xFF21, 1),
    (0xFF3B, 0), (0xFF41, 1), (0xFF5B, 0), (0xFF66, 10), (0xFFA0, 9), (0xFFE0, 0), (0x10000, 12),
    (0x1F000, 0), (0x20000, 11),
]
UNKNOWN = "und"
BUCKET_BITS = 18
#: Characters scored at a time.
CHUNK = 1 << 20
_LETTER = regex.compile(r"\p{L}")
_STARTS = np.array([start for start, _ in SCRIPT_RUNS])
_BITS = np.array([1 << script if script else 0 for _, script in SCRIPT_RUNS], dtype=np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """``scores[bucket, language]`` in nats per character triple; ``scripts[language]`` as bits."""

    languages: tuple[str, ...]
    scores: np.ndarray
    scripts: np.ndarray


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts with a blank around each, a mask of non-blanks, and text starts."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([1, *(len(t) + 1 for t in lowered)])
    return codes, ~((codes == 32) | ((codes >= 9) & (codes <= 13))), starts


def _buckets(codes: np.ndarray, solid: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The hash bucket of the character triple around each position in ``at``; all blanks are alike."""
    codes = np.where(solid, codes, 32).astype(np.uint64)
    key = (codes[at - 1] << np.uint64(42)) ^ (codes[at] << np.uint64(21)) ^ codes[at + 1]
    return (key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)


def _script_bits(codes: np.ndarray) -> np.ndarray:
    bits = _BITS[np.searchsorted(_STARTS, codes, side="right") - 1]
    # Single letters among the signs, such as 々 and ℂ, belong to no script of the table.
    signs = np.flatnonzero((bits == 0) & (codes > 0x7F))
    if len(signs):
        found, number = np.unique(codes[signs], return_inverse=True)
        bits[signs] = np.array([1 << 12 if _LETTER.match(chr(c)) else 0 for c in found], np.uint16)[number]
    return bits


def train_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", docs_per_language: int = 500
) -> LanguageModel:
    """Learn from labelled texts.

    Uses at most ``docs_per_language`` different whole texts of each language, those with the smallest
    hash.  Rows with a null text or language are ignored; without any others the model knows no language.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    labelled = labelled.withColumn("_order", F.xxhash64("text"))
    # Hashes alone settle where each language's sample ends, so only sampled texts are shuffled.
    order = Window.partitionBy("lang").orderBy("_order")
    first = labelled.select("lang", "_order").distinct().withColumn("_n", F.row_number().over(order))
    last = first.where(F.col("_n") <= docs_per_language).groupBy("lang").agg(F.max("_order").alias("_last"))
    sample = labelled.join(F.broadcast(last), "lang").where("_order <= _last").dropDuplicates(["lang", "_order"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                codes, solid, _ = _characters([text])
                bucket, n = np.unique(_buckets(codes, solid, np.flatnonzero(solid)), return_counts=True)
                script, m = np.unique(_script_bits(codes), return_counts=True)
                keys = np.concatenate([bucket.astype(np.int64), -1 - script.astype(np.int64)])
                counts = np.concatenate([n, m])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys)), pa.array(keys), pa.array(counts)], ["lang", "key", "n"]
                )

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, key bigint, n bigint")
    rows = counted.groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(rows["lang"].unique()))
    counts = np.zeros((1 << BUCKET_BITS, len(languages)))
    scripts = np.zeros(len(languages), np.uint16)
    for i, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        triples, letters = own[own["key"] >= 0], own[own["key"] < -1]
        counts[triples["key"], i] = triples["n"]
        common = letters["key"][letters["n"] >= 0.01 * letters["n"].sum()]
        scripts[i] = np.bitwise_or.reduce((-1 - common.to_numpy()).astype(np.uint16), initial=0)
    seen = max((counts.sum(axis=1) > 0).sum(), 1)
    scores = np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * seen))
    return LanguageModel(languages, scores.astype(np.float32), scripts)


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The most likely language of each word.

    ``scores[word, language]`` of all documents, one after the other; document ``d`` has the words
    ``bounds[d]`` to ``bounds[d + 1]``.  Changing language between two words costs ``penalty``.
    """
    sizes = np.diff(bounds)
    by_size = np.argsort(-sizes, kind="stable")
    first, sizes = bounds[:-1][by_size], sizes[by_size]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")
    stays = np.ones(scores.shape, bool)
    leader = np.zeros(len(scores), np.int64)
    total = np.zeros((len(sizes), scores.shape[1]))
    for t in range(steps):
        n = active[t]
        word, best = first[:n] + t, total[:n]
        if t:
            top = best.max(axis=1, keepdims=True) - penalty
            leader[word] = best.argmax(axis=1)
            stays[word] = best >= top
            best = np.maximum(best, top)
        total[:n] = best + scores[word]
    labels = np.empty(len(scores), np.int64)
    state = total.argmax(axis=1)
    for t in reversed(range(steps)):
        n = active[t]
        word, now = first[:n] + t, state[:n]
        labels[word] = now
        state[:n] = np.where(stays[word, now], now, leader[word])
    return labels


def _label(model: LanguageModel, texts: list[str], penalty: float):
    """Per text: its spans as (first word, words, language number, letters), in order."""
    codes, solid, text_starts = _characters(texts)
    at = np.flatnonzero(solid)
    begins = np.flatnonzero(~solid[at - 1])  # in ``at``, where a word begins
    if not len(begins):
        return [[] for _ in texts]
    bits = _script_bits(codes[at])
    letters = np.add.reduceat((bits > 0).astype(np.int64), begins)
    script = np.bitwise_or.reduceat(bits, begins)
    scores = np.add.reduceat(model.scores[_buckets(codes, solid, at)], begins, axis=0)
    fits = (script[:, None] & model.scripts[None, :]) > 0
    scores = np.where(fits | ~fits.any(axis=1, keepdims=True), scores, scores.min(axis=1, keepdims=True) - 2 * penalty)
    scores[letters == 0] = 0  # numbers and signs belong to whatever is around them
    bounds = np.searchsorted(at[begins], text_starts)
    labels = best_path(scores, bounds, penalty)
    change = np.ones(len(labels), bool)
    change[1:] = labels[1:] != labels[:-1]
    change[bounds[:-1][bounds[:-1] < len(labels)]] = True
    span = np.flatnonzero(change)
    weight = np.add.reduceat(letters, span)
    length = np.diff(np.append(span, len(labels)))
    owner = np.searchsorted(bounds, span, side="right") - 1
    spans: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
    for d, s, n, w in zip(owner.tolist(), (span - bounds[owner]).tolist(), length.tolist(), weight.tolist()):
        spans[d].append((s, n, int(labels[bounds[d] + s]), w))
    return spans


def language_spans(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", penalty: float = 12.0
) -> DataFrame:
    """Language spans of each whole text, and the language that holds most of its letters.

    Returns the id, ``lang``, ``score`` (the share of letters in spans of that language, 0 to 1) and
    ``spans``: first word (from 0), number of words and language of each.  Null texts and texts
    without a letter are ``und`` with score 0 and no spans, as is everything if the model knows no
    language.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    schema = (
        f"`{id_col}` {id_type}, lang string, score double, "
        "spans array<struct<start: bigint, words: bigint, lang: string>>"
    )
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if t and _LETTER.search(t) and model.languages else "" for t in batch["_text"].to_pylist()]
            ends = np.cumsum([len(t) for t in texts]) // CHUNK
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)]
            langs, scores, spans = [], [], []
            for a, b in zip(cuts, cuts[1:]):
                for own in _label(model, texts[a:b], penalty):
                    held = np.zeros(len(model.languages) + 1)
                    for _, _, lang, letters in own:
                        held[lang] += letters
                    total = held.sum()
                    langs.append(model.languages[held.argmax()] if total else UNKNOWN)
                    scores.append(held.max() / total if total else 0.0)
                    spans.append([(s, n, model.languages[x]) for s, n, x, _ in own] if total else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["_id"],
                    pa.array(langs, pa.string()),
                    pa.array(scores, pa.float64()),
                    pa.array([[dict(zip(("start", "words", "lang"), s)) for s in own] for own in spans], span_type),
                ],
                [id_col, "lang", "score", "spans"],
            )

    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(label, schema)
