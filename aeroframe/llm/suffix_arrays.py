"""Removing byte strings that occur more than once in a corpus, found with suffix arrays.

A suffix array over a whole corpus fits in no task, so the strings are dealt out first.  Every
string of ``length`` bytes has a key, the smallest hash among its short substrings, and equal
strings have equal keys wherever they stand.  Neighbouring strings mostly share their key and
travel together as one stretch of text.  Keys that occur once hold nothing repeated.  Stretches of
equal content are sent once, with their number of copies.

The stretches of some keys are then sorted together in two stages: only suffixes that are smaller
than their successors are compared directly, and a scan over the buckets of first bytes puts all
others in place.  Strings whose common prefix with a neighbour is long enough are repeated.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.storage import stored
from aeroframe.llm.word_hashes import CHUNK_BYTES, hash_bytes

#: Length of the substrings whose hashes make keys.
GRAM_BYTES = 32
#: Text sorted together by one task, and the most that one key may have; see ``repeated_strings``.
PART_BYTES = 4 << 20
#: Put between texts that are sorted together; its first byte is smaller than its successor.
SEPARATOR = "\x00\x01"

_SPANS = "array<struct<start: bigint, length: bigint>>"
_SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64())])
_SAME = ["key", "content", "starts"]


def smaller_than_successor(codes: np.ndarray) -> np.ndarray:
    """Which suffixes sort before the suffix one byte later; the last two bytes differ."""
    turns = np.flatnonzero(codes[:-1] != codes[1:])
    # Equal bytes in a row share the answer of the last of them.
    small = np.repeat(codes[turns] < codes[turns + 1], np.diff(turns, prepend=-1))
    return np.append(small, small[-1])


def in_text_order(joined: str, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of the ``depth`` characters that begin there.

    The first eight are compared as numbers.  Strings are only cut out for places that agree in these,
    one group at a time, since those of all places would take ``depth`` times the room of the text.
    """
    codes = np.frombuffer(joined.encode("latin-1") + bytes(8), np.uint8)
    begins = np.zeros(len(places), np.uint64)
    for i in range(min(depth, 8)):
        begins = begins << np.uint64(8) | codes[places + i]
    order = np.argsort(begins, kind="stable")
    places, begins = places[order], begins[order]
    edges = np.flatnonzero(np.diff(begins)) + 1
    firsts, ends = np.append(0, edges), np.append(edges, len(places))
    alike = ends - firsts > 1
    for first, end in zip(firsts[alike].tolist(), ends[alike].tolist()):
        places[first:end] = sorted(places[first:end].tolist(), key=lambda p: joined[p : p + depth])
    return places


def sorted_suffixes(texts: list[str], starts: list[int], depth: int) -> tuple[str, np.ndarray]:
    """All texts joined, and the first ``starts`` positions of each in the order of what follows them.

    Texts hold one character a byte.  Suffixes that agree in ``depth`` bytes stay in any order.
    """
    joined = SEPARATOR.join([*texts, ""])
    codes = np.frombuffer(joined.encode("latin-1"), np.uint8)
    small = smaller_than_successor(codes)
    begins = np.cumsum([0, *(len(t) + len(SEPARATOR) for t in texts[:-1])])
    ends = begins + np.array(starts)
    # A larger suffix is placed after its successor, so each text is needed up to a smaller one.
    smalls = np.flatnonzero(small)
    lasts = smalls[np.searchsorted(smalls, ends)]
    needed = np.zeros(len(codes) + 1, np.int8)
    needed[begins] += 1
    needed[lasts + 1] -= 1
    needed = np.cumsum(needed[:-1], dtype=np.int8).astype(bool)
    wanted = np.zeros(len(codes) + 1, np.int8)
    wanted[begins] += 1
    wanted[ends] -= 1
    wanted = np.cumsum(wanted[:-1], dtype=np.int8).astype(bool)

    compared = in_text_order(joined, np.flatnonzero(needed & small), depth)
    cuts = np.searchsorted(codes[compared], np.arange(257))
    first = codes.tobytes()
    larger = [array("q") for _ in range(256)]
    # One more place, for the predecessor of position 0.
    placed_later = (needed & ~small).tobytes() + b"\x00"
    order = []
    for byte in range(256):
        smaller = array("q", compared[cuts[byte] : cuts[byte + 1]].tobytes())
        for bucket in (larger[byte], smaller):
            for p in bucket:  # The bucket of larger ones grows while it is read.
                if placed_later[p - 1]:
                    larger[first[p - 1]].append(p - 1)
            found = np.array(bucket, np.int64)
            order.append(found[wanted[found]])
        larger[byte] = array("q")
    return joined, np.concatenate(order)


def repeated_starts(texts: list[str], starts: list[int], length: int) -> list[np.ndarray]:
    """Per text: which of its first ``starts`` positions begin a string that begins elsewhere too."""
    joined, order = sorted_suffixes(texts, starts, length)
    repeated = np.zeros(len(joined), bool)
    places = array("q", order.tobytes())
    same = np.fromiter((joined[a : a + length] == joined[b : b + length] for a, b in pairwise(places)), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    begins = np.cumsum([0, *(len(t) + len(SEPARATOR) for t in texts[:-1])])
    return [repeated[b : b + n] for b, n in zip(begins.tolist(), starts)]


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, 1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(to_come[: len(values) - width + 1], so_far[width - 1 : len(values)])


def _within(keys: np.ndarray, grams: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more among ``grams[first:last]``."""
    known, number = np.unique(keys, return_inverse=True)
    seen = np.zeros(1 << 20, bool)
    seen[known >> np.uint64(44)] = True
    at = np.flatnonzero(seen[grams >> np.uint64(44)])
    near = np.minimum(np.searchsorted(known, grams[at]), len(known) - 1)
    exact = known[near] == grams[at]
    places = np.sort(near[exact] << 32 | at[exact])
    second = np.searchsorted(places, number << 32 | first) + 1
    places = np.append(places, np.iinfo(np.int64).max)
    return places[np.minimum(second, len(places) - 1)] < (number << 32 | last)


def _stretches(pieces: list[tuple], length: int, id_type: pa.DataType) -> pa.RecordBatch:
    """The strings of some pieces of text, ``(id, offset, bytes)``, as stretches that share a key."""
    data, sizes = b"".join(p[2] for p in pieces), [len(p[2]) for p in pieces]
    ends, owner = np.cumsum(sizes), np.repeat(np.arange(len(pieces)), sizes)
    at = np.arange(len(data) - GRAM_BYTES + 1)
    grams = hash_bytes(data, at, at + GRAM_BYTES)
    keys = _sliding_least(grams, length - GRAM_BYTES + 1)
    inside = np.flatnonzero(np.arange(len(keys)) + length <= ends[owner[: len(keys)]])
    keys, owner = keys[inside], owner[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    begins = np.flatnonzero(new)
    first, starts, owner = inside[begins], np.diff(np.append(begins, len(inside))), owner[begins]
    last = first + starts - 1 + length
    offsets = np.array([p[1] for p in pieces]) - (ends - sizes)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([p[0] for p in pieces], id_type).take(pa.array(owner)),
            pa.array(first + offsets[owner]),
            pa.array(keys[begins].view(np.int64)),
            pa.array(hash_bytes(data, first, last).view(np.int64)),
            pa.array(starts),
            pa.array(_within(keys[begins], grams, first, last - GRAM_BYTES + 1)),
        ],
        ["id", "first", *_SAME, "periodic"],
    )


def _spans(marked: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(marked.astype(np.int8), prepend=0, append=0))
    return [{"start": a, "length": b - a} for a, b in edges.reshape(-1, 2).tolist()]


def repeated_strings(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """Per document with any: ``id`` and ``found``, where strings begin that begin elsewhere too.

    ``found`` lists, per stretch, its ``first`` byte and ``runs`` of such places, counted from there.
    A key with more text than a task can sort, such as one in a passage that a large part of the
    corpus shares, has its strings counted one by one by their hashes.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_field = f"id {source.schema[0].dataType.simpleString()}"

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, size = [], 0
        for batch in batches:
            for i, text in zip(batch["id"].to_pylist(), batch["text"]):
                text = text.as_py() or b""
                for offset in range(0, len(text) - length + 1, CHUNK_BYTES):
                    pieces.append((i, offset, text[offset : offset + CHUNK_BYTES + length - 1]))
                    size += len(pieces[-1][2])
                    if size >= CHUNK_BYTES:
                        yield _stretches(pieces, length, batch["id"].type)
                        pieces, size = [], 0
        if pieces:
            yield _stretches(pieces, length, batch["id"].type)

    fields = f"{id_field}, first bigint, key bigint, content bigint, starts bigint, periodic boolean"
    stretches = stored(source.mapInArrow(cut, fields), "text-stretches")
    contents = stretches.groupBy(*_SAME).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("periodic").alias("periodic"),
        F.first("id").alias("id"),
        F.first("first").alias("first"),
    )
    text_bytes = F.sum(F.col("starts") + length)
    keys = contents.groupBy("key").agg(text_bytes.alias("key_bytes"), F.sum("copies").alias("n"), F.max("periodic").alias("p"))
    shared = keys.where("n > 1 or p").select("key", (F.col("key_bytes") > PART_BYTES).alias("large"))
    contents = stored(contents.join(shared, "key"), "text-contents")
    total, any_large = contents.agg(text_bytes, F.max("large")).first()
    parts = (total or 0) // PART_BYTES + 1

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["wanted"].to_pylist()):
                text = text.as_py()
                for w in wanted:
                    w["data"] = text[w["first"] : w["first"] + w["starts"] + length - 1]
                yield pa.RecordBatch.from_pylist(wanted, fetched)

    fetched = pa.schema(
        [(c, pa.int64()) for c in [*_SAME, "copies", "first"]] + [("large", pa.bool_()), ("data", pa.binary())]
    )
    wanted = contents.groupBy("id").agg(F.collect_list(F.struct(*_SAME, "copies", "first", "large")).alias("wanted"))
    texts = source.join(wanted, "id").mapInArrow(
        fetch, "key bigint, content bigint, starts bigint, copies bigint, first bigint, large boolean, data binary"
    )

    def sort(table: pa.Table) -> pa.Table:
        starts, copies = table["starts"].to_pylist(), table["copies"].to_pylist()
        marked = repeated_starts([t.as_py().decode("latin-1") for t in table["data"]], starts, length)
        runs = [_spans(m | (n > 1)) for m, n in zip(marked, copies)]
        found = table.select(_SAME).append_column("runs", pa.array(runs, pa.list_(_SPAN)))
        return found.filter(pa.array([bool(r) for r in runs]))

    small = texts.where("not large").withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
    runs = small.groupBy("part").applyInArrow(sort, f"key bigint, content bigint, starts bigint, runs {_SPANS}")
    if any_large:
        runs = runs.unionByName(_counted_one_by_one(texts.where("large"), length))
    found = stretches.join(runs, _SAME)
    return found.groupBy("id").agg(F.collect_list(F.struct("first", "runs")).alias("found"))


def _counted_one_by_one(texts: DataFrame, length: int) -> DataFrame:
    """Like sorting the stretches of a key, by counting the hash of every string."""

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = np.arange(row["starts"])
                same = [pa.array(np.full(len(at), row[c])) for c in [*_SAME, "copies"]]
                hashes = pa.array(hash_bytes(row["data"], at, at + length).view(np.int64))
                yield pa.RecordBatch.from_arrays([*same, pa.array(at), hashes], [*_SAME, "copies", "start", "string"])

    fields = "key bigint, content bigint, starts bigint, copies bigint, start bigint, string bigint"
    rows = texts.mapInArrow(strings, fields)
    repeated = rows.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    place = F.struct("start", F.lit(1).cast("bigint").alias("length"))
    return rows.join(repeated, "string").groupBy(*_SAME).agg(F.collect_list(place).alias("runs"))


def _covered(found: list[dict], length: int) -> list[dict]:
    """The bytes covered by the found strings, as separate spans in order."""
    begins = sorted((f["first"] + r["start"], f["first"] + r["start"] + r["length"] - 1 + length) for f in found for r in f["runs"])
    spans: list[dict] = []
    for start, end in begins:
        if spans and start <= spans[-1]["start"] + spans[-1]["length"]:
            spans[-1]["length"] = max(spans[-1]["length"], end - spans[-1]["start"])
        else:
            spans.append({"start": start, "length": end - start})
    return spans


def remove_repeated_bytes(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the strings of ``length`` UTF-8 bytes that also begin anywhere else.

    Returns the id, ``n_bytes``, ``n_removed``, ``removed`` (separate spans of bytes) and ``kept``, the
    other bytes in one piece, which may cut characters.  Strings are judged on the input, so every copy
    goes, also one that overlaps another.  Null counts as empty, and texts under ``length`` bytes lose
    nothing.  Ids are unique; other columns are ignored.  ``length`` is above ``GRAM_BYTES``.
    """
    found = repeated_strings(docs, length, id_col, text_col)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = source.schema[0].dataType.simpleString()

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, own in zip(batch["text"], batch["found"].to_pylist()):
                text, spans = text.as_py() or b"", _covered(own or [], length)
                edges = [0, *(x for s in spans for x in (s["start"], s["start"] + s["length"])), len(text)]
                sizes.append(len(text))
                removed.append(spans)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            n_removed = [n - len(k) for n, k in zip(sizes, kept)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(removed, pa.list_(_SPAN)), pa.array(kept, pa.binary())],
                [id_col, "n_bytes", "n_removed", "removed", "kept"],
            )

    return source.join(found, "id", "left").mapInArrow(
        remove, f"`{id_col}` {id_type}, n_bytes bigint, n_removed bigint, removed {_SPANS}, kept binary"
    )
