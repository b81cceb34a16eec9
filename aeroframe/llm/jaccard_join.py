"""Near-duplicate documents: texts whose sets of word shingles have a high Jaccard similarity.

Two similar sets cannot differ in more than a few elements.  So whatever order all shingles are
put in, the first few of both sets in that order, their prefixes, share one.  Orders that begin
with the rarest shingles leave hardly any unrelated pairs.  The filter is applied under two
orders in turn: documents are first divided into groups connected by shared prefix shingles
with the rarest first, then each group is divided again by prefixes in hash order.  Only within
the groups that remain are sets compared, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.llm.components import connected_components
from aeroframe.llm.storage import stored
from aeroframe.llm.tally import Items, Occurrences, Totals, tally
from aeroframe.llm.word_hashes import hash_words, mixed

#: Documents compared in one task; larger groups are compared part by part.
PART_DOCUMENTS = 500
#: Documents of a larger group that are compared with all others first.
PIVOTS = 16
#: Shingles compared at a time.
COLUMNS = 1 << 14


def shingle_sets(docs: DataFrame, percent: int, length: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: ``n_shingles``, ``signature`` of its set, and ``shared``.

    ``shared`` lists the hashes of shingles that other documents have too, rarest first.  It is
    null where they are too few for any other set to be similar.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def describe(table: pa.Table) -> Items:
        words = hash_words([t or b"" for t in table["_text"].cast(pa.binary()).to_pylist()], lower=True)
        first, hashes = words.runs(length)
        owner = np.searchsorted(words.bounds, first, side="right") - 1
        n_words = np.diff(words.bounds)
        for size in range(1, length):  # a shorter text is one shingle
            short = np.flatnonzero(n_words == size)
            starts, runs = words.runs(size)
            hashes = np.append(hashes, runs[np.searchsorted(starts, words.bounds[short])])
            owner = np.append(owner, short)
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        new = np.ones(len(order), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
        owner, hashes = owner[new], hashes[new]
        bounds = np.searchsorted(owner, np.arange(len(n_words) + 1))
        sums = np.append(np.uint64(0), np.cumsum(mixed(hashes), dtype=np.uint64))
        signature = sums[bounds[1:]] - sums[bounds[:-1]]
        places, distinct = Occurrences.of(hashes)
        counts = np.bincount(places.items(), minlength=len(distinct))
        return Items(hashes[distinct], counts, (table["_id"].combine_chunks(), bounds, signature, places))

    def resolve(notes, totals: Totals) -> pa.RecordBatch:
        ids, bounds, signature, places = notes
        place = places.items()
        found, n = totals.counts[place], np.diff(bounds)
        owner = np.repeat(np.arange(len(n)), n)
        shared = np.bincount(owner[found > 1], minlength=len(n))
        near = (shared > 0) & (100 * shared >= percent * n)
        chosen = np.flatnonzero((found > 1) & near[owner])
        hashes = totals.hashes[place[chosen]].view(np.int64)
        order = np.lexsort((hashes, found[chosen], owner[chosen]))
        offsets = np.append(0, np.cumsum(np.where(near, shared, 0)))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[order]), mask=pa.array(~near))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(n), pa.array(signature.view(np.int64)), lists], [id_col, "n_shingles", "signature", "shared"]
        )

    schema = f"`{id_col}` {id_type}, n_shingles bigint, signature bigint, shared array<bigint>"
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return tally(source, "_text", describe, resolve, schema, return_hashes=True)


def _grouped(sets: DataFrame, ordered: Column, percent: int) -> DataFrame:
    """``sets`` with ``group`` divided further, by shared prefix shingles in the order ``ordered``.

    Shingles that one document alone has come first in every order, so they only shorten the prefix.
    """
    allowed = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    prefix = (allowed + 1 - (F.col("n_shingles") - F.size("shared"))).cast("int")
    tokens = sets.select("id", "group", F.explode(F.slice(ordered, F.lit(1), prefix)).alias("token"))
    first = tokens.groupBy("group", "token").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    links = tokens.join(first.where("n > 1"), ["group", "token"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links)
    return sets.drop("group").join(found.toDF("id", "group"), "id")


def _similar(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each document the smallest id it is linked with, directly or through others here."""
    tokens, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.zeros((len(sets), len(sets)), np.float32)
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    for start in range(0, len(tokens), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    least = ids.copy()
    while True:
        new = np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (new == least).all():
            return least
        least = new


def _compared(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` within each set of rows that agree in ``group``, ``one`` and ``two``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        ids, sizes = table["id"].to_numpy(), table["n_shingles"].to_numpy()
        sets = [s.values.to_numpy() for s in table["shared"]]
        least = _similar(ids, sizes, sets, percent)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(least)], ["a", "b"])

    rows = rows.select("group", "one", "two", "id", "n_shingles", "shared")
    return rows.groupBy("group", "one", "two").applyInArrow(compare, "a bigint, b bigint")


def _numbers(start: Column, end: Column) -> Column:
    """The whole numbers from ``start`` up to, not including, ``end``."""
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _links(groups: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets of each group.

    A group of up to ``PART_DOCUMENTS`` is compared at once.  A larger one is cut into parts, and about
    ``PIVOTS`` of its documents are compared with every part.  That connects most copies of one text,
    and documents already connected need no comparison with each other.  What is left to compare are
    parts that are not connected yet.
    """
    n, parts, own = F.count(F.lit(1)), F.col("parts"), F.pmod(F.xxhash64("id"), F.col("parts"))
    sizes = groups.groupBy("group").agg(n.alias("n")).withColumn("parts", F.ceil(F.col("n") / PART_DOCUMENTS))
    placed = groups.join(sizes, "group")
    pivot = (parts > 1) & (F.pmod(F.xxhash64(F.lit(PIVOTS), "id"), F.ceil(F.col("n") / PIVOTS)) == 0)
    places = F.when(pivot, _numbers(F.lit(0).cast("long"), parts)).otherwise(F.array(own))
    first = stored(_compared(placed.select("*", F.explode(places).alias("one"), F.lit(0).alias("two")), percent), "links")
    large = placed.where(parts > 1).select("group", "id")  # the sets join again where they are needed
    if large.isEmpty():
        return first

    known = connected_components(first.join(large.select(F.col("id").alias("a")), "a", "left_semi"))
    large = large.join(known.toDF("id", "label"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    # Connected documents that fill a part have parts of their own; all others share parts.
    labels = large.groupBy("group", "label").agg(n.alias("n")).withColumn("alone", F.col("n") >= PART_DOCUMENTS)
    labels = labels.withColumn("kind", F.when(F.col("alone"), F.col("label")).otherwise(0))
    kinds = labels.groupBy("group", "alone", "kind").agg(F.ceil(F.sum("n") / PART_DOCUMENTS).alias("parts"))
    in_group = Window.partitionBy("group")
    up_to = in_group.orderBy("alone", "kind").rowsBetween(Window.unboundedPreceding, 0)
    kinds = kinds.select("*", F.sum("parts").over(up_to).alias("end"), F.sum("parts").over(in_group).alias("all"))
    kinds = kinds.where(~F.col("alone") | (parts < F.col("all")))
    begin, end = F.col("end") - parts, F.col("end")
    others = F.concat(
        _numbers(F.lit(0).cast("long"), begin),
        F.when(F.col("alone"), F.array().cast("array<bigint>")).otherwise(_numbers(begin, end)),
        _numbers(end, F.col("all")),
    )
    rest = (
        large.join(labels.drop("n"), ["group", "label"])
        .join(kinds, ["group", "alone", "kind"])
        .select("id", (begin + own).alias("own"), F.explode(others).alias("other"))
        .select("id", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    )
    return first.union(_compared(groups.join(rest, "id"), percent))


def near_duplicates(
    docs: DataFrame, percent: int = 80, length: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Returns the id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.  Two
    documents are linked if their sets of ``length``-word shingles, A to Z in lower case, have a
    Jaccard similarity of at least ``percent``/100.  A text of fewer words is one shingle; a text
    without words, or null, is linked with nothing.  Ids are unique whole numbers.
    """
    sets = stored(shingle_sets(docs, percent, length, id_col, text_col).withColumnRenamed(id_col, "id"), "shingle-sets")
    # Equal sets are one from here on.
    keys = ["n_shingles", "signature"]
    firsts = sets.where("n_shingles > 0").groupBy(*keys).agg(F.min("id").alias("first"))
    copies = sets.where("n_shingles > 0").select("id", *keys).join(firsts, keys).select("id", "first")
    distinct = sets.where(F.col("shared").isNotNull()).join(firsts.select(F.col("first").alias("id")), "id")
    distinct = distinct.select("id", "n_shingles", "shared", F.lit(0).cast("long").alias("group"))
    groups = _grouped(distinct, F.col("shared"), percent)
    groups = stored(_grouped(groups, F.sort_array("shared"), percent), "candidate-groups")

    found = connected_components(_links(groups, percent)).toDF("first", "component")
    member = copies.join(found, "first", "left").select("id", F.coalesce("component", "first").alias("component_id"))
    return sets.join(member, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
