"""Reading large CSV files in parts, although quoted fields may hold line breaks.

Spark hands out a file in blocks that begin at a line, which may lie within a quoted field.  A first
pass finds for every block how it would end if it began inside or outside quotes; following these
ends from the first block on tells how each block really begins.  A second pass then joins the lines of
each row.  Rows that go over the border of a block are put together from its parts.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aeroframe.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

_BLOCK = ["path", "start"]


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``, if one was (``inside``) or was not open before it.

    A field is quoted if it begins with a quote; within it, two quotes stand for one.
    """
    at = 0
    while True:
        if not inside and line.startswith('"', at):
            inside, at = True, at + 1
        if inside:
            at = line.find('"', at)
            while at >= 0 and line.startswith('""', at):
                at = line.find('"', at + 2)
            if at < 0:
                return True
            inside = False
        at = line.find(",", at) + 1
        if not at:
            return False


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Array]]:
    """Lines in order, as runs that share their file and block."""
    for batch in batches:
        paths, starts = batch["path"].to_pylist(), batch["start"].to_pylist()
        begin = 0
        for i in range(1, len(paths) + 1):
            if i == len(paths) or starts[i] != starts[begin] or paths[i] != paths[begin]:
                yield paths[begin], starts[begin], batch["value"].slice(begin, i - begin)
                begin = i


def _block_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, whether quotes are open at its end if they were not, or were, at its begin."""
    ends: dict[tuple, list[bool]] = {}
    for path, start, lines in _runs(batches):
        end = ends.setdefault((path, start), [False, True])
        for line in lines.filter(pc.match_substring(lines, '"')).to_pylist():
            end[:] = [ends_inside(line, inside) for inside in end]
    for (path, start), (outside, inside) in ends.items():
        row = {"path": [path], "start": [start], "after_outside": [outside], "after_inside": [inside]}
        yield pa.RecordBatch.from_pydict(row)


def _blocks_inside(lines: DataFrame) -> set[tuple[str, int]]:
    """The few blocks that begin within a quoted field."""
    ends = lines.mapInArrow(_block_ends, "path string, start bigint, after_outside boolean, after_inside boolean")
    # Blocks without a quote leave things as they are, so only the others and the order matter.
    blocks = F.array_sort(F.collect_list(F.struct("start", "after_outside", "after_inside")))
    begin = F.struct(F.lit(False).alias("inside"), F.array().cast("array<bigint>").alias("found"))

    def follow(state, block):
        after = F.when(state["inside"], block["after_inside"]).otherwise(block["after_outside"])
        found = F.when(state["inside"], F.concat(state["found"], F.array(block["start"]))).otherwise(state["found"])
        return F.struct(after.alias("inside"), found.alias("found"))

    found = ends.groupBy("path").agg(F.aggregate(blocks, begin, follow)["found"].alias("found"))
    return {tuple(r) for r in found.select("path", F.explode("found")).collect()}


def _rows(inside_blocks: set[tuple[str, int]], parts: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins lines into rows: those that lie within a block, or else the ``parts`` of those that do not.

    The header row is left out.  Parts say whether their row began in an earlier block.
    """

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, inside, continued, at_header, held = None, False, False, False, []

        def emit(found: list[str], continued: bool) -> pa.RecordBatch:
            n = len(found)
            return pa.RecordBatch.from_pydict(
                {"path": [block[0]] * n, "start": pa.array([block[1]] * n, pa.int64()), "row": found, "continued": [continued] * n}
            )

        for path, start, lines in _runs(batches):
            if block != (path, start):
                if held and parts:
                    yield emit(["\n".join(held)], continued)
                block, held = (path, start), []
                inside = continued = block in inside_blocks
                at_header = start == 0
            found = []
            for line in lines.to_pylist():
                held.append(line)
                if '"' in line:
                    inside = ends_inside(line, inside)
                if inside:
                    continue
                if at_header:
                    at_header = False
                elif continued:
                    if parts:
                        yield emit(["\n".join(held)], True)
                    continued = False
                elif not parts:
                    found.append("\n".join(held))
                held = []
            if found:
                yield emit(found, False)
        if held and parts:
            yield emit(["\n".join(held)], continued)

    return join


def _whole_rows(parts: DataFrame) -> DataFrame:
    """Rows put together from their parts: each begins with one that is not continued."""

    def assemble(table: pa.Table) -> pa.Table:
        rows: list[list[str]] = []
        for part in table.sort_by([("start", "ascending"), ("continued", "descending")]).to_pylist():
            if not part["continued"]:
                rows.append([])
            rows[-1].append(part["row"])
        return pa.table({"path": pa.array([table["path"][0].as_py()] * len(rows)), "row": ["\n".join(r) for r in rows]})

    return parts.groupBy("path").applyInArrow(assemble, "path string, row string")


def read_split_csv(
    spark: SparkSession,
    path: str,
    larger_than: int,
    schema: StructType,
    places: Callable[[str, list[str | None]], list[int | None]],
    options: Mapping[str, str],
) -> DataFrame:
    """``source_file`` and ``fields`` of the rows of all files with more than ``larger_than`` bytes.

    ``places`` gives the wanted positions for a file and its header, which must lie on one line;
    ``fields`` holds the texts there.  ``schema`` has a field for each position.  Lines end with a line feed,
    with or without a carriage return.
    """
    files = {k: v for k, v in options.items() if k in ("recursiveFileLookup", "pathGlobFilter")}
    text = spark.read.options(**files, lineSep="\n").text(path).where(F.col("_metadata.file_size") > larger_than)
    lines = text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value")

    def headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for path, start, lines in _runs(batches):
            if start == 0 and path not in seen:
                seen.add(path)
                yield pa.RecordBatch.from_pydict({"path": [path], "header": [lines[0].as_py()]})

    found = lines.where("start = 0").mapInArrow(headers, "path string, header string").collect()
    order = {r["path"]: places(r["path"], [*next(csv.reader([r["header"].rstrip("\r")])), None]) for r in found}

    inside = _blocks_inside(lines)
    fields = "path string, start bigint, row string, continued boolean"
    rows = lines.mapInArrow(_rows(inside, parts=False), fields).select("path", "row")
    if inside:
        rows = rows.union(_whole_rows(lines.mapInArrow(_rows(inside, parts=True), fields)))
    by_file = F.create_map(*(F.lit(x) for p, o in order.items() for x in (p, [-1 if i is None else i for i in o])))
    row = F.regexp_replace("row", "\r$", "")
    rows = rows.where(row != "")
    parsed = F.from_csv(row, schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), dict(options))
    texts = F.array(*(parsed[f] for f in schema.fieldNames()))
    name = F.element_at(F.split("path", "/"), -1)
    return rows.select(name.alias("source_file"), F.transform(by_file[F.col("path")], lambda i: F.when(i >= 0, F.get(texts, i))).alias("fields"))
