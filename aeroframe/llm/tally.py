"""Corpus-wide counts of hashed items, such as passages or words, answered block by block.

Items are far more numerous than documents, so they do not travel as rows.  Texts are taken in
blocks of a few megabytes; a block sends its distinct items, already counted, as one packed
array to each of many buckets; each bucket adds up the counts of its items over all blocks and
answers each block in the same way.  An item that occurs everywhere thus costs one entry a block,
and no task holds more than a bucket or a block.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 4 << 20
#: As a total: leave the block's own count as it is.
NO_ANSWER = -1
_SENT = "bucket bigint, block string, hashes binary, places binary, counts binary"


@dataclass
class Items:
    """Distinct ``hashes`` of a block with their ``counts``, and ``notes`` for reading the answer."""

    hashes: np.ndarray
    counts: np.ndarray
    notes: Any = field(default=None)


@dataclass
class Totals:
    """Corpus-wide ``counts`` of a block's items, in their order.

    ``first_seen`` counts the items with a positive total that are attributed to this block, so
    that it adds up to the number of distinct items.  ``hashes`` is there for items found more
    than once, where it was asked for, and 0 for others.
    """

    counts: np.ndarray
    first_seen: int
    hashes: np.ndarray | None


def _planes(numbers: np.ndarray) -> bytes:
    """First the low bytes of all numbers, then the next ones, and so on."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _whole(planes: bytes, size: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(f"<u{size}").ravel()


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the greatest needs, high bytes apart so that they compress."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return bytes([kind.itemsize]) + _planes(numbers.astype(kind))


def unpack(data: bytes) -> np.ndarray:
    return _whole(data[1:], data[0]).astype(np.int64)


@dataclass(frozen=True)
class Occurrences:
    """Which positions of a block hold the same item, kept as small steps that compress well."""

    size: int
    later: np.ndarray
    leader: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> tuple[Occurrences, np.ndarray]:
        """The occurrences, and the positions of first ones; items are numbered in their order."""
        order = np.argsort(hashes, kind="stable")
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[order[1:]] != hashes[order[:-1]]
        first = np.zeros(len(hashes), bool)
        first[order[new]] = True
        leader = np.empty(len(hashes), np.int64)
        leader[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        later = np.flatnonzero(~first)
        number = (np.cumsum(first) - 1)[leader[later]]
        steps = np.diff(later, prepend=0).astype(np.uint32), np.diff(number, prepend=0).astype(np.int32)
        return cls(len(hashes), *steps), np.flatnonzero(first)

    def items(self) -> np.ndarray:
        """The number of the item at each position."""
        later = np.cumsum(self.later, dtype=np.int64)
        first = np.ones(self.size, bool)
        first[later] = False
        number = np.cumsum(first) - 1
        number[later] = np.cumsum(self.leader, dtype=np.int64)
        return number


def squeeze(notes: Any) -> bytes:
    """Any Python value, pickled and compressed."""
    data = pickle.dumps(notes)
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def restore(data: bytes) -> Any:
    size = int.from_bytes(data[:8], "little")
    return pickle.loads(pa.decompress(data[8:], size, codec="zstd", asbytes=True))


def bucket_count(spark: SparkSession) -> int:
    """How many buckets a count has."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, by its upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def text_blocks(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.Table]:
    """The rows in blocks of about ``BLOCK_BYTES`` of text, at least one row each."""
    held, size = [], 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[text]), 0).to_pylist()
        start = 0
        for i, length in enumerate(lengths, 1):
            size += length
            if size >= BLOCK_BYTES:
                yield pa.Table.from_batches([*held, batch.slice(start, i - start)])
                held, size, start = [], 0, i
        if start < len(lengths):
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def tally(
    docs: DataFrame,
    text: str,
    describe: Callable[[pa.Table], Items],
    resolve: Callable[[Any, Totals], pa.RecordBatch],
    schema: str,
    return_hashes: bool = False,
    judge: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] | None = None,
) -> DataFrame:
    """``resolve(notes, totals)`` of every block of ``docs``, as one table of ``schema``.

    ``judge``, if given, sees the sorted hashes of a bucket with their totals and returns what to
    answer instead (``NO_ANSWER`` for nothing) and which items ``first_seen`` is to count.  Hashes that
    agree in their upper 32 bits share a bucket.

    ``describe`` turns a block of rows into ``Items``.  The rows of ``docs`` must come in the same
    order when a task is repeated, as those of stored tables do.
    """
    buckets = bucket_count(docs.sparkSession)

    def row(bucket: int, block: str, *content: bytes) -> pa.RecordBatch:
        names = [c.split()[0] for c in _SENT.split(", ")]
        kinds = [pa.int64(), pa.string(), *[pa.binary()] * 3]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((bucket, block, *content), kinds)], names)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for n, table in enumerate(text_blocks(batches, text)):
            items, block = describe(table), f"{part}-{n}"
            # Buckets below 0 carry the notes past the counting.
            yield row(-1 - (part + n) % buckets, block, b"", pack(items.counts), squeeze(items.notes))
            bucket = bucket_of(items.hashes, buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[b] : cuts[b + 1]]
                places = pack(np.diff(own, prepend=0))
                yield row(int(b), block, _planes(items.hashes[own]), places, pack(items.counts[own]))

    def add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key[0].as_py() < 0:
            yield from batches
            return
        blocks = [r for batch in batches for r in zip(*(batch[i].to_pylist() for i in range(1, 5)))]
        hashes = np.concatenate([_whole(h, 8).view(np.uint64) for _, h, _, _ in blocks])
        counts = np.concatenate([unpack(c) for *_, c in blocks])
        order = np.argsort(hashes, kind="stable")
        begins = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        sums = np.add.reduceat(counts[order], begins)
        values, counted = judge(hashes[order[begins]], sums) if judge else (sums, sums > 0)
        totals = np.empty_like(counts)
        totals[order] = np.repeat(values, np.diff(np.append(begins, len(order))))
        first = np.zeros(len(order), bool)
        first[order[begins[counted]]] = True
        told = ((totals != counts) | (return_hashes & (totals > 1))) & (totals != NO_ANSWER)
        at = 0
        for block, own, places, _ in blocks:
            here = slice(at, at := at + len(own) // 8)
            which = told[here]
            where = np.cumsum(unpack(places))[which]
            answer = pickle.dumps((int(first[here].sum()), pack(totals[here][which])))
            yield row(0, block, _planes(hashes[here][which]) if return_hashes else b"", pack(np.diff(where, prepend=0)), answer)

    def answer(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in zip(*(batch[i].to_pylist() for i in (0, 2, 3, 4)))]
        (counts, notes), = [(unpack(c), n) for bucket, _, c, n in rows if bucket < 0]
        hashes, first_seen = np.zeros(len(counts) if return_hashes else 0, np.uint64), 0
        for bucket, own, places, told in rows:
            if bucket >= 0:
                first, totals = pickle.loads(told)
                where = np.cumsum(unpack(places))
                counts[where] = unpack(totals)
                first_seen += first
                if return_hashes:
                    hashes[where] = _whole(own, 8).view(np.uint64)
        yield resolve(restore(notes), Totals(counts, first_seen, hashes if return_hashes else None))

    sent = docs.mapInArrow(send, _SENT)
    added = sent.groupBy("bucket").applyInArrow(add_up, _SENT)
    return added.groupBy("block").applyInArrow(answer, schema)
