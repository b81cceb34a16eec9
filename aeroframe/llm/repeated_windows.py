"""Removing passages that occur more than once in a corpus.

Every window of ``window`` consecutive words is hashed and counted over the whole corpus.
Windows whose hash occurs again anywhere, in the same document or another, are merged into
maximal intervals of words, and those intervals are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.tally import Items, Occurrences, Totals, tally
from aeroframe.llm.word_hashes import hash_words


def repeated_intervals(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Maximal intervals of repeated words: the id and ``removed``, a list of first word and length.

    Only documents with such words are listed.  Words are compared as written.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def describe(table: pa.Table) -> Items:
        words = hash_words([t or b"" for t in table["_text"].cast(pa.binary()).to_pylist()])
        first, hashes = words.runs(window)
        found, distinct = Occurrences.of(hashes)
        counts = np.bincount(found.items(), minlength=len(distinct))
        return Items(hashes[distinct], counts, (table["_id"].combine_chunks(), np.searchsorted(first, words.bounds), found))

    def resolve(notes, totals: Totals) -> pa.RecordBatch:
        ids, runs, found = notes
        start = np.flatnonzero((totals.counts > 1)[found.items()])
        owner = np.searchsorted(runs, start, side="right") - 1
        start = start - runs[owner]
        # A new interval begins where the windows before, of the same text, end earlier.
        new = np.ones(len(start), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (start[1:] > start[:-1] + window)
        begins = np.flatnonzero(new)
        last = np.append(begins[1:], len(start)) - 1 if len(start) else begins
        spans = pa.StructArray.from_arrays(
            [pa.array(start[begins]), pa.array(start[last] + window - start[begins])], ["start", "length"]
        )
        holders, offsets = np.unique(owner[begins], return_index=True)
        lists = pa.ListArray.from_arrays(pa.array(np.append(offsets, len(begins)), pa.int32()), spans)
        return pa.RecordBatch.from_arrays([ids.take(pa.array(holders)), lists], [id_col, "removed"])

    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return tally(
        source, "_text", describe, resolve, f"`{id_col}` {id_type}, removed array<struct<start: bigint, length: bigint>>"
    )


def remove_repeated(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without its repeated passages.

    Returns the id, ``n_words``, ``n_removed``, ``kept`` (the other words joined by one space) and
    ``removed`` (intervals of words).  Windows are judged on the input, so every copy of a passage
    goes.  Null and empty texts have no words; texts shorter than a window lose none.  Ids are
    unique; other columns are ignored.
    """
    intervals = repeated_intervals(docs, window, id_col, text_col)
    source = docs.select(id_col, F.col(text_col).alias("_text"))
    id_field = f"`{id_col}` {source.schema[0].dataType.simpleString()}"

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, removed in zip(batch["_text"].cast(pa.binary()), batch["removed"].to_pylist()):
                words = (text.as_py() or b"").split()
                n_words.append(len(words))
                for span in reversed(removed or []):
                    del words[span["start"] : span["start"] + span["length"]]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch[id_col], pa.array(n_words), pa.array(n_removed), pa.array(kept).cast(pa.string()), batch["removed"]],
                [id_col, "n_words", "n_removed", "kept", "removed"],
            )

    return source.join(intervals.hint("shuffle_hash"), id_col, "left").mapInArrow(
        cut,
        f"{id_field}, n_words bigint, n_removed bigint, kept string, removed array<struct<start: bigint, length: bigint>>",
    )
