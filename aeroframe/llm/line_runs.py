"""Deleting runs of lines that repeat an earlier part of a corpus.

Lines are hashed, and of every window of consecutive lines the smallest hash is its fingerprint,
so two documents that share a window are sure to share its fingerprint.  Windows whose fingerprint
occurs once drop out.  The others are joined with the first window of equal content in the corpus;
windows that overlap or lie side by side make up whole runs.  The first
occurrence stays and later ones are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.columns import let, word_count
from aeroframe.llm.storage import stored


def _windows(text: Column, window: int, long_line: int) -> Column:
    """Windows of ``window`` lines with words, and shorter ones of at least ``long_line`` words together."""
    lines = F.transform(
        F.split(text, "\n"),
        lambda x, i: F.struct(i.alias("line"), F.xxhash64(x).alias("hash"), word_count(x).alias("words")),
    )

    def run(first: Column, last: Column, hashes: list[Column]) -> Column:
        return F.struct(
            first["line"].alias("first"),
            last["line"].alias("last"),
            F.xxhash64(*hashes).alias("run"),
            F.array_min(F.array(*hashes)).alias("fingerprint"),
        )

    def build(written: Column) -> Column:
        def of(size: int) -> Column:
            def enough(x: Column, i: Column) -> Column:
                return sum((F.get(written, i + j)["words"] for j in range(1, size)), x["words"]) >= long_line

            # Null where the lines are too short.
            runs = F.transform(
                F.slice(written, F.lit(1), F.greatest(F.size(written) - (size - 1), F.lit(0))),
                lambda x, i: F.when(
                    F.lit(True) if size == window else enough(x, i),
                    run(x, F.get(written, i + (size - 1)), [F.get(written, i + j)["hash"] for j in range(size)]),
                ),
            )
            return F.filter(runs, lambda x: x.isNotNull())

        return F.concat(*(of(size) for size in range(1, window + 1)))

    return let(F.filter(lines, lambda x: x["words"] > 0), build)


def repeated_lines(docs: DataFrame, window: int, long_line: int, id_col: str, text_col: str) -> DataFrame:
    """Per document with any: ``removed``, the numbers of lines that repeat an earlier run."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    windows = docs.select(F.col(id_col).alias("id"), F.inline(_windows(text, window, long_line)))
    windows = stored(windows, "line-windows")
    fingerprints = windows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    matched = windows.join(fingerprints.select("fingerprint"), "fingerprint")
    place = F.struct("id", "first")
    earliest = matched.groupBy("run").agg(F.min(F.struct("id", "first", "last")).alias("earliest"))
    # A run that overlaps its own first occurrence, as in lines that alternate, is no copy of it.
    after = (F.col("id") > F.col("earliest.id")) | (F.col("first") > F.col("earliest.last"))
    later = matched.join(earliest, "run").where((place >= F.struct("earliest.id", "earliest.first")) & after)
    lines = F.flatten(F.collect_set(F.sequence("first", "last")))
    return later.groupBy("id").agg(F.array_distinct(lines).alias("removed"))


def drop_repeated_lines(
    docs: DataFrame, window: int = 3, long_line: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with later copies of runs of lines deleted from the text.

    A run is at least ``window`` consecutive lines, lines without words not counting, or fewer lines of
    together at least ``long_line`` words; shorter repeats, such as a licence line, stay.  Earlier means a smaller
    id, or further up in the same text without overlap.  Adds ``n_lines`` and ``n_removed``, in place of earlier columns
    of these names.  Null texts stay null.  Ids
    are unique; all other columns pass through.
    """
    # Names that no column of ``docs`` has.
    removed = repeated_lines(docs, window, long_line, id_col, text_col).toDF("_removed_id", "_removed")
    joined = docs.join(removed, docs[id_col] == removed["_removed_id"], "left")
    lines = F.split(F.col(text_col), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_removed")
    text = let(lines, lambda x: F.concat_ws("\n", F.transform(kept, lambda i: F.get(x, i))))
    text = F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(text).alias(text_col)
    return joined.select(
        *(text if c == text_col else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed")),
        F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed")).alias("n_removed"),
    )
