"""Packing tokenised documents into training sequences with as little padding as possible.

Documents longer than a sequence are cut; what remains are pieces of known length.  Only the
number of pieces of each length matters for packing, and there are no more lengths than a
sequence has tokens, so ``fill_plan`` works on that short table.  It fills one sequence at a
time by minimum bin slack: around the longest piece left, a subset-sum search over the
available lengths, with sums held as the bits of one integer, finds the fullest combination.
The combination is used as often as its pieces last.  Spark then numbers the pieces of each
length and every piece looks up its place in the plan.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aeroframe.llm.columns import running_totals
from aeroframe.llm.storage import stored

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 0
PART_BITS = 12
#: Runs of blanks or of other characters that the quick encoder fails on or takes very long for.
LONG_RUN = re.compile(r"\s{1000}|\S{10000}")


def _encoder(ranks: bytes):
    import tiktoken

    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding(
        "documents", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def _patient_encoder(vocabulary: str):
    """The same tokens from the vocabulary in JSON: slower, but at ease with runs of any length."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def token_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_file: str | None = None,
) -> DataFrame:
    """Tokenise whole texts and cut what is longer than ``capacity``.

    A document is its token ids followed by the end id 0; a null text is empty.  Returns per
    piece: the id, ``piece`` from 0, ``start`` (ids of the document before it), ``length`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers).  Where a document is
    cut, its first piece takes the remainder and all others are full.  ``ranks_file`` is the
    byte-pair vocabulary as base64 tokens with ranks; default: ``byte_bpe_50k.tiktoken`` in
    ``TOKENIZER_DIR``.  Texts with ``LONG_RUN`` are encoded from the ``.json`` file beside it.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    with open(f"{os.path.splitext(ranks_file)[0]}.json", encoding="utf-8") as file:
        vocabulary = file.read()
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = source.schema["_id"].dataType
    fields = [StructField(id_col, id_type)] + [
        StructField(n, LongType()) for n in ("piece", "start", "length", "ids_crc32")
    ]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quick, patient = _encoder(ranks).encode_ordinary, None
        for batch in batches:
            rows: list[tuple[int, ...]] = []
            for i, text in enumerate(batch["_text"]):
                text = text.as_py() or ""
                if LONG_RUN.search(text):
                    patient = patient or _patient_encoder(vocabulary)
                    ids = patient(text)
                else:
                    ids = quick(text)
                ids = np.array([*ids, END_OF_DOCUMENT], dtype="<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [
                    (i, n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
                ]
            table = np.array(rows, dtype=np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"].take(pa.array(table[:, 0])), *(pa.array(c) for c in table.T[1:])],
                [id_col, "piece", "start", "length", "ids_crc32"],
            )

    return source.mapInArrow(cut, StructType(fields))


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best: the greatest sum up to ``room``.

    Longer pieces are preferred, so that short ones remain for later gaps.
    """
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & within
            left -= take
            take *= 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


def fill_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(how many sequences, pieces of each length in one of them)``, covering all pieces."""
    left, plan = {x: n for x, n in counts.items() if n}, []
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        used = fullest({x: n for x, n in others.items() if n}, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        times = min(left[x] // n for x, n in used.items())
        plan.append((times, used))
        left = {x: n for x, n in ((x, n - times * used.get(x, 0)) for x, n in left.items()) if n}
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first rank, pieces a sequence, first sequence, offset), sorted by the first two."""
    rows, ranks, sequence = [], {}, 0
    for times, used in plan:
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            rows.append((length, ranks.get(length, 0), n, sequence, offset))
            ranks[length] = ranks.get(length, 0) + n * times
            offset += length * n
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, capacity: int = 2048, id_col: str = "doc_id", **reading) -> DataFrame:
    """The pieces of ``token_pieces`` with ``sequence_id`` and ``offset``, their place in the packing.

    Each sequence is filled without gaps from offset 0 and holds at most ``capacity`` ids.  Every
    document takes part, empty ones with their end id alone; rows with equal ids are packed as
    separate documents.  An empty table gives an empty one.
    """
    pieces = stored(token_pieces(docs, capacity, id_col, **reading), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(fill_plan(counts, capacity))
    order = F.xxhash64(id_col, "piece")
    parts = pieces.withColumn("_order", order).withColumn("_part", F.shiftright("_order", 64 - PART_BITS))
    earlier = running_totals(
        parts.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")), "length", "_part", "_n"
    )
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_order", id_col, "piece", "ids_crc32"))
    ranked = parts.withColumn("_within", within - 1).join(earlier, ["length", "_part"])
    ranked = ranked.select(*pieces.columns, (F.col("_before") + F.col("_within")).alias("_rank"))
    schema = StructType(
        [*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())]
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.unique(places[:, 0])
        first = np.searchsorted(places[:, 0], lengths)
        last = np.append(first[1:], len(places))
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            row = np.empty(len(length), np.int64)
            for value in np.unique(length):
                at, own = np.searchsorted(lengths, value), length == value
                starts = places[first[at] : last[at], 1]
                row[own] = first[at] + np.searchsorted(starts, rank[own], side="right") - 1
            _, start, each, sequence, offset = places[row].T
            turn, slot = np.divmod(rank - start, each)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + turn), pa.array(offset + slot * length)], schema.names
            )

    return ranked.mapInArrow(place, schema)
