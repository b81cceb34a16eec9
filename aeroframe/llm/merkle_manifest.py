"""A dataset as one Merkle tree, with a witness that ties every row to the root.

The rows of each group, in order, are the leaves of a tree whose nodes have up to ``WIDTH``
children; the group roots, in order, are the leaves of a last tree.  A row's witness holds its
siblings at every level, so that anyone can compute the root from the row and its witness alone.

Trees grow by appending.  A new node takes the siblings before it as its partial witness, and each
sibling that is completed later extends it.  Blocks of leaves are aligned with the tree, so each is
grown by a task of its own; block roots are then appended to further blocks in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.columns import running_totals
from aeroframe.llm.storage import stored

WIDTH = 8
#: Levels grown by one task: WIDTH to this power leaves.
BLOCK_LEVELS = 4

_WITNESS = "array<struct<place: int, siblings: string>>"
_STEP = pa.struct([("place", pa.int32()), ("siblings", pa.string())])


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and itself, or a dash if null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def fold(digest: Column, witness: Column) -> Column:
    """The root that ``digest`` and its siblings lead to."""

    def join(node: Column, step: Column) -> Column:
        before = step["place"] * 64
        left = F.substring(step["siblings"], F.lit(1), before)
        return F.sha2(F.concat(left, node, F.substring(step["siblings"], before + 1, F.length(step["siblings"]))), 256)

    return F.aggregate(witness, digest, join)


class GrowingTree:
    """A tree of hex digests that grows by appending and keeps every node's siblings up to date."""

    def __init__(self) -> None:
        self.open: list[list[str]] = [[]]
        self.siblings: list[list[str]] = [[]]

    def append(self, digest: str, level: int = 0) -> None:
        if level == len(self.open):
            self.open.append([])
            self.siblings.append([])
        run, siblings = self.open[level], self.siblings[level]
        for i in range(len(siblings) - len(run), len(siblings)):
            siblings[i] += digest
        siblings.append("".join(run))
        run.append(digest)
        if len(run) == WIDTH:
            self._close(level)

    def _close(self, level: int) -> None:
        digest = sha256("".join(self.open[level]).encode()).hexdigest()
        self.open[level] = []
        self.append(digest, level + 1)

    def finish(self, levels: int) -> str:
        """The root: the first node that is alone on its level, at least ``levels`` above the leaves."""
        level = 0
        while level < levels or len(self.siblings[level]) > 1:
            if self.open[level]:
                self._close(level)
            level += 1
        return self.open[level][0]

    def witness(self, leaf: int) -> list[dict]:
        """Place among its siblings, and these, for the nodes from ``leaf`` up to below the root."""
        steps = []
        for siblings in self.siblings[:-1]:
            steps.append({"place": leaf % WIDTH, "siblings": siblings[leaf]})
            leaf //= WIDTH
        return steps


def _grown(block: pa.Table, height: int) -> tuple[GrowingTree, str, pa.Table]:
    """The tree of a block of nodes, its root, and the nodes in order.

    The only block of a group ends at the group's root; others end ``height`` levels above.
    """
    block, tree = block.sort_by("position"), GrowingTree()
    for digest in block["digest"].to_pylist():
        tree.append(digest)
    return tree, tree.finish(height if block["total"][0].as_py() > WIDTH**height else 0), block


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``position`` from 0 within ``group``, and the ``total`` of the group.

    Rows are sorted in ranges and counted per range, so a large group is spread over tasks.
    """
    keys = ["group", *(F.asc_nulls_first(c) for c in order)]
    ranges = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = stored(nodes, "tree-rows").repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    nodes = stored(nodes.withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "tree-ranges")
    counts = nodes.groupBy("group", "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    offsets = counts.join(running_totals(counts, "group", "_range", "_n"), ["group", "_range"])
    offsets = offsets.join(counts.groupBy("group").agg(F.sum("_n").alias("total")), "group")
    position = F.col("_before") + F.col("_at") - F.col("_first")
    return nodes.join(offsets, ["group", "_range"]).withColumn("position", position).drop("_range", "_at", "_n", "_first", "_before")


def _block() -> Column:
    return F.floor(F.col("position") / WIDTH**BLOCK_LEVELS).alias("block")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the roots of its blocks, the roots of blocks of these, and so on to one root a group."""

    height = BLOCK_LEVELS

    def close(key: tuple, block: pa.Table) -> pa.Table:
        _, root, block = _grown(block, height)
        total = -(-block["total"][0].as_py() // WIDTH**height)
        return pa.table({"group": [key[0].as_py()], "position": [key[1].as_py()], "total": [total], "digest": [root]})

    levels, total = [nodes], 2
    while total and total > 1:
        roots = levels[-1].select("group", "position", "total", "digest").groupBy("group", _block())
        levels.append(stored(roots.applyInArrow(close, "group string, position bigint, total bigint, digest string"), "tree-roots"))
        total = levels[-1].agg(F.max("total")).first()[0]
    return levels


def _with_witnesses(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The first of ``levels`` with witnesses; ``top`` has those of the group roots, and columns for all below."""
    extra, height = [f for f in top.schema if f.name not in ("group", "position", "witness")], BLOCK_LEVELS

    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        tree, _, block = _grown(block, height)
        upper = above["witness"][0].as_py()
        steps = pa.array([tree.witness(i) + upper for i in range(len(block))], pa.list_(_STEP))
        block = block.append_column("witness", steps)
        for f in extra:
            block = block.append_column(f.name, pa.repeat(above[f.name][0], len(block)))
        return block

    for nodes in reversed(levels[:-1]):
        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema]
        fields += [f"witness {_WITNESS}", *(f"{f.name} {f.dataType.simpleString()}" for f in extra)]
        above = top.select("group", F.col("position").alias("block"), "witness", *(f.name for f in extra))
        top = nodes.groupBy("group", _block()).cogroup(above.groupBy("group", "block")).applyInArrow(extend, ", ".join(fields))
    return top


def add_witnesses(rows: DataFrame, digest: str = "leaf", group: str = "lang", order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``rows`` with ``witness``, ``subroot`` (the root of its group) and ``root`` (of the whole dataset).

    Leaves are the ``digest`` of each row, ordered by ``order`` within ``group``, nulls first; rows equal
    there follow their digests.  Groups are ordered as UTF-8 bytes, null first.  All columns pass through,
    except that earlier ones called like the three new ones are replaced.  No rows give no rows.
    """
    names = [c for c in rows.columns if c not in ("witness", "subroot", "root")]
    key = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(order)]
    nodes = rows.select(key.alias("group"), *keys, F.col(digest).alias("digest"), F.struct(*names).alias("row"))
    levels = _levels(_placed(nodes, [*(f"_key{i}" for i in range(len(order))), "digest"]))

    subroots = levels[-1].select(F.lit("").alias("group"), F.col("group").alias("name"), "digest")
    top_levels = _levels(_placed(subroots, ["name"]))
    top = top_levels[-1].select("group", "position", F.col("digest").alias("root"), F.array().cast(_WITNESS).alias("witness"))
    top = _with_witnesses(top_levels, top)
    top = top.select(F.col("name").alias("group"), F.lit(0).cast("bigint").alias("position"), F.col("digest").alias("subroot"), "root", "witness")
    return _with_witnesses(levels, top).select("row.*", "witness", "subroot", "root")
