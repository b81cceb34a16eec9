"""Language-model scores from a probabilistic suffix tree over words.

The states of the tree are contexts, the 1 to ``DEPTH`` words just before a word.  A context is kept
only if its next-word distribution diverges from that of all words: two of its next words are then
far more often equal than two words of the corpus.  A word is scored from the longest kept context
that ends before it, else from the root, the distribution of all words.  Each kept distribution is
smoothed towards that of the next shorter kept context, and the shortest towards the root.

Words are counted first and get whole numbers, small ones for frequent words.  Then each place sends
the run of four words that begins there, once a block.  Sorted, such runs hold the counts of all
their beginnings, and so of all contexts and their next words.  Runs meet by their first word.  Those
that begin with a frequent word are dealt out further by their first two words, and the word's sums are
put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.storage import stored
from aeroframe.llm.tally import Items, Totals, bucket_count, bucket_of, pack, restore, squeeze, tally, unpack
from aeroframe.llm.word_hashes import hash_words, mixed

DEPTH = 3
#: How many times likelier than in the corpus two next words of a kept context are to be equal.
DIVERGENCE = 20.0
#: Weight of the next shorter context in a kept distribution, in observations.
SMOOTHING = 10.0
#: A word is frequent if it is more than this share of all, and dealt out by such shares: 20,000 at most.
FREQUENT = 1e-4
#: Runs of words that one bucket is to hold, about.
BUCKET_RUNS = 1_000_000
_END_HASH = np.uint64(0x13198A2E03707344)
#: Numbers of unknown words, of the three places before a text, and of its end.  Words follow.
_UNKNOWN, _STARTS, _END, _FIRST_WORD = 0, (1, 2, 3), 4, 5
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def _ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each value among the distinct ones, and where each distinct one is found."""
    order = np.argsort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[order[1:]] != values[order[:-1]]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(new) - 1
    return ranks, order[new]


def _number_words(docs: DataFrame) -> DataFrame:
    """Blocks of texts as numbered words, with what they add to the totals of the training texts.

    ``_texts`` holds the ids, whether each text is for training, its number of words and end, the
    words by their place in a list, and that list: numbers and counts in training texts.
    """
    buckets = bucket_count(docs.sparkSession)

    def describe(table: pa.Table) -> Items:
        words = hash_words([t or b"" for t in table["_text"].cast(pa.binary()).to_pylist()], lower=True)
        n = np.diff(words.bounds) + 1
        line = np.insert(words.hashes & ~np.uint64(1), words.bounds[1:], _END_HASH)
        train = table["_train"].to_numpy()
        ranks, found = _ranks(line)
        frequent = np.argsort(-np.bincount(ranks, minlength=len(found)), kind="stable")
        place = np.empty_like(frequent)
        place[frequent] = np.arange(len(frequent))
        listed = place[ranks]
        counts = np.bincount(listed, np.repeat(train, n), len(found)).astype(np.int64)
        # Taking ids copies them, so that the notes do not hold the whole batch they came from.
        ids = table["_id"].combine_chunks().take(pa.array(np.arange(len(n))))
        return Items(line[found[frequent]], counts, (ids, train, n, pack(listed)))

    def number(hashes: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if totals.max(initial=0) > _LOW:
            raise OverflowError("a word occurs more than 4,294,967,295 times")
        rank = np.empty(len(totals), np.int64)
        rank[np.argsort(-totals, kind="stable")] = np.arange(len(totals))
        numbers = np.where(hashes == _END_HASH, _END, _FIRST_WORD + rank * buckets + bucket_of(hashes, buckets))
        return np.where(totals > 0, numbers << 32 | totals, 0), totals > 0

    def resolve(notes, totals: Totals) -> pa.RecordBatch:
        ids, train, n, listed = notes
        numbers, counts = totals.counts >> 32, totals.counts & 0xFFFFFFFF
        learned = np.bincount(unpack(listed), np.repeat(train, n), len(numbers))
        equal = float((learned * counts)[numbers != _END].sum())
        texts = squeeze((ids, train, n, listed, pack(numbers), pack(counts)))
        row = [texts], [int(n[train].sum())], [int(train.sum())], [equal], [totals.first_seen]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in row], ["_texts", "_tokens", "_trained", "_equal", "_distinct"])

    schema = "_texts binary, _tokens bigint, _trained bigint, _equal double, _distinct bigint"
    return tally(docs, "_text", describe, resolve, schema, judge=number).withColumn("_block", F.uuid())


class _Runs:
    """The distinct runs of ``DEPTH`` + 1 words of a block, by bucket, and where they begin.

    A run ends early after a word that occurs once at most, as what follows it is no repeated context.
    """

    def __init__(self, texts: bytes, trained: int, frequent: float, buckets: int):
        self.ids, self.train, self.n, listed, numbers, counts = restore(texts)
        listed, numbers, counts = unpack(listed), unpack(numbers), unpack(counts)
        begins = np.cumsum(self.n + DEPTH) - self.n - DEPTH
        self.at = np.delete(np.arange((self.n + DEPTH).sum()), (begins[:, None] + np.arange(DEPTH)).ravel())
        self.line = np.zeros(len(listed) + DEPTH * len(self.n) + DEPTH, np.uint64)
        self.line[(begins[:, None] + np.arange(DEPTH)).ravel()] = np.tile(_STARTS, len(self.n))
        self.line[self.at] = numbers[listed]
        self.counts = np.full(len(self.line), trained)
        self.counts[self.at] = counts[listed]
        last = (self.counts < 2) | (self.line == _END)
        first = np.flatnonzero(~last[:-DEPTH])
        a, b, c, d = (self.line[first + k] for k in range(DEPTH + 1))
        c[last[first + 1]] = 0
        d[last[first + 1] | last[first + 2]] = 0
        begin, rest = a << _HALF | b, c << _HALF | d
        (x, _), (y, _) = _ranks(begin), _ranks(rest)
        run, found = _ranks(x << 32 | y)
        begin, rest, a = begin[found], rest[found], a[found]
        shares = np.ceil(self.counts[first[found]] / frequent).astype(np.uint64)
        bucket = bucket_of(mixed(a << _HALF | mixed(begin) % shares), buckets)
        order = np.argsort(bucket, kind="stable")
        self.cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        self.begin, self.rest, self.heavy = begin[order], rest[order], shares[order] > 1
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.first, self.run = first, place[run]


def _sums(values: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over stretches that begin where ``new`` is true, and the stretch of each value."""
    return np.add.reduceat(values, np.flatnonzero(new)), np.cumsum(new) - 1


def _kept(pairs: np.ndarray, size: np.ndarray, equal: float) -> np.ndarray:
    """Whether contexts that occur ``size`` times, with so many ``pairs`` of equal next words, are states."""
    return (size > 1) & (pairs > DIVERGENCE * equal * size * (size - 1.0))


def _count_runs(blocks: DataFrame, equal: float, *settings) -> DataFrame:
    """What each block's runs need to know of the contexts they begin with.

    ``_answer`` has five numbers a run: how often its first two words occur, plus one; how often the
    first two and three do, and the first three and four, with one added to the second of each.  They
    are 0 where the context is not kept.  Whether a frequent word is kept follows from the
    rows with ``_word``: ``_pairs`` adds up to its number of pairs of equal next words.
    """

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch["_block"].to_pylist(), batch["_texts"]):
                runs = _Runs(texts.as_py(), *settings)
                learned = np.repeat(runs.train, runs.n + DEPTH)[runs.first]
                counts = np.bincount(runs.run, learned, len(runs.begin)).astype(np.int64)
                sent = [], []
                for b in np.flatnonzero(np.diff(runs.cuts)):
                    own = slice(runs.cuts[b], runs.cuts[b + 1])
                    begin, rest = runs.begin[own], runs.rest[own]
                    parts = np.diff(begin >> _HALF, prepend=np.uint64(0)), begin & _LOW, rest >> _HALF, rest & _LOW
                    sent[0].append(int(b))
                    sent[1].append(squeeze((*map(pack, parts), pack(counts[own]), np.packbits(runs.heavy[own]))))
                names = ["_bucket", "_block", "_runs"]
                columns = [pa.array(sent[0], pa.int64()), pa.array([block] * len(sent[0]), pa.string()), pa.array(sent[1], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)

    def add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, parts = [], []
        for batch in batches:
            for block, sent in zip(batch["_block"].to_pylist(), batch["_runs"]):
                *numbers, heavy = restore(sent.as_py())
                a, b, c, d, counts = map(unpack, numbers)
                blocks.append((block, len(a)))
                parts.append((np.cumsum(a) << 32 | b, c << 32 | d, counts, np.unpackbits(heavy, count=len(a)).astype(bool)))
        begin, rest, counts, heavy = map(np.concatenate, zip(*parts))
        del parts
        order = np.argsort(_ranks(begin)[0] << 32 | _ranks(rest)[0])
        begin, rest, counts, heavy = begin[order], rest[order], counts[order], heavy[order]
        changes, new = (begin >> 32, begin, rest >> 32, rest), np.zeros(len(order), bool)
        new[0], levels = True, []
        for part in changes:
            new = new.copy()
            new[1:] |= part[1:] != part[:-1]
            levels.append((new, *_sums(counts, new)))
        answers = []
        for k, ((outer, size, group), (inner, seen, own)) in enumerate(zip(levels, levels[1:])):
            pairs = np.add.reduceat(seen * (seen - 1.0), own[outer])
            keep = _kept(pairs, size, equal)[group]
            if k == 0:
                words = outer & heavy
                sums = (begin[words] >> 32), pairs[group[words]]
                keep |= heavy
            else:
                keep &= ~np.isin(begin & 0xFFFFFFFF if k == 1 else rest >> 32, (_UNKNOWN, _END))
                answers.append(np.where(keep, size[group], 0))
            answers.append(np.where(keep, seen[own] + 1, 0))
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        answers, at = [a[back] for a in answers], 0
        told = []
        for _, size in blocks:
            told.append(squeeze([pack(a[at : at + size]) for a in answers]))
            at += size
        none = [None] * len(sums[0])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([key[0].as_py()] * (len(blocks) + len(none)), pa.int64()),
                pa.array([b for b, _ in blocks] + none, pa.string()),
                pa.array(told + none, pa.binary()),
                pa.array([None] * len(blocks) + sums[0].tolist(), pa.int64()),
                pa.array([None] * len(blocks) + sums[1].tolist(), pa.float64()),
            ],
            ["_bucket", "_block", "_answer", "_word", "_pairs"],
        )

    sent = blocks.select("_block", "_texts").mapInArrow(send, "_bucket bigint, _block string, _runs binary")
    return sent.groupBy("_bucket").applyInArrow(add_up, "_bucket bigint, _block string, _answer binary, _word bigint, _pairs double")


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts with a model of those for which ``training`` is true.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by the root alone: counts plus one, all
    unseen words being one kind) and ``score`` (log10 probability by the tree).  A to Z count as
    lower case.  A null text is its end alone.  Without training texts every token is unknown.
    """
    source = docs.select(
        F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.coalesce(training, F.lit(False)).alias("_train")
    )
    blocks = stored(_number_words(source), "numbered-words", release=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("_tokens", "_trained", "_equal", "_distinct")]
    tokens, trained, equal, distinct = blocks.agg(*sums).first()
    equal /= max(tokens, 1) ** 2  # the chance that two tokens are the same word
    buckets = max(bucket_count(docs.sparkSession), int(tokens // BUCKET_RUNS))
    settings = trained, FREQUENT * tokens, buckets
    answers = stored(_count_runs(blocks, equal, *settings), "word-runs", release=True)
    words = answers.where("_word is not null").groupBy("_word").agg(F.sum("_pairs")).collect()
    pairs = np.array(sorted((w, p) for w, p in words), float).reshape(-1, 2)

    def resolve(texts: pa.Table, told: pa.Table) -> pa.Table:
        runs = _Runs(texts["_texts"][0].as_py(), *settings)
        numbers = [[] for _ in range(2 * DEPTH - 1)]
        for i in np.argsort(told["_bucket"].to_numpy()):
            for column, part in zip(numbers, restore(told["_answer"][int(i)].as_py())):
                column.append(unpack(part))
        seen = np.zeros((2 * DEPTH, len(runs.line)), np.int64)
        for k, column in enumerate(numbers, 1):
            seen[k, runs.first] = np.concatenate([*column, np.zeros(0, np.int64)])[runs.run]
        seen[0] = runs.counts
        if len(pairs):
            place = np.minimum(np.searchsorted(pairs[:, 0], runs.line), len(pairs) - 1)
            seen[1, (pairs[place, 0] == runs.line) & ~_kept(pairs[place, 1], seen[0], equal)] = 0
        count = runs.counts[runs.at]
        base = (count + 1.0) / (tokens + distinct + 1.0)
        chances = base.copy()
        for k in range(DEPTH):  # from short contexts to long ones
            size, found = seen[2 * k : 2 * k + 2, runs.at - k - 1]
            chances = np.where(found > 0, (found - 1 + SMOOTHING * chances) / (size + SMOOTHING), chances)
        begins = np.cumsum(runs.n) - runs.n
        known, base, scores = (np.add.reduceat(x, begins) for x in ((count > 0).astype(np.int64), np.log10(base), np.log10(chances)))
        columns = [runs.ids, *map(pa.array, (runs.n, known, np.full(len(known), tokens), base, scores))]
        return pa.Table.from_arrays(columns, [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = source.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    told = answers.where("_block is not null").select("_block", "_bucket", "_answer")
    return blocks.select("_block", "_texts").groupBy("_block").cogroup(told.groupBy("_block")).applyInArrow(resolve, schema)
