"""Document fingerprints as Merkle trees over phrases, paragraphs and sections.

The leaves are phrases, short pieces of a line that end where the bytes just before say so, with or
without blanks in the text.  An edit thus changes the phrases that it touches, and no later ones.
Phrases make paragraphs (lines), paragraphs make sections, sections make the root.  A section
ends at a blank line, or after a paragraph whose own hash says so, so that an edit moves no
section border but its own.  Equal roots mean equal texts.  Where roots differ, equal nodes
show what is unchanged, and the first differing branch at each level leads to the edit.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: Whether a phrase ends depends on this many bytes before its end.
CUT_BYTES = 8
#: One place in this many ends a phrase.
PHRASE_BYTES = 32
#: Phrases are no longer than this; it takes effect in text that repeats itself.
LONGEST_PHRASE = 256
#: Without a blank line, one paragraph in this many ends a section.
SECTION_PARAGRAPHS = 8

LEVELS = ("sections", "paragraphs", "phrases")
_TREE = StructType([StructField("root", StringType()), *(StructField(x, ArrayType(LongType())) for x in LEVELS)])


def _digest(level: bytes, content: bytes) -> bytes:
    return blake2b(content, digest_size=16, person=level).digest()


def _numbers(nodes: list[bytes]) -> list[int]:
    return [int.from_bytes(n[:8], "little", signed=True) for n in nodes]


_WEIGHTS = np.random.default_rng(7).integers(0, 1 << 63, (CUT_BYTES, 256), dtype=np.uint64)


def phrase_ends(data: bytes) -> list[int]:
    """Where phrases may end, in order: the places that the ``CUT_BYTES`` bytes before them choose.

    Of neighbouring places only the first counts, so a long run of one character stays whole.
    """
    codes = np.frombuffer(data, np.uint8)
    n = max(len(codes) - CUT_BYTES + 1, 0)
    sums = np.zeros(n, np.uint64)
    for i, weights in enumerate(_WEIGHTS):
        sums += weights[codes[i : i + n]]
    chosen = (sums >> np.uint64(40)) % np.uint64(PHRASE_BYTES) == 0
    return (np.flatnonzero(chosen & ~np.append(False, chosen)[:n]) + CUT_BYTES).tolist()


def build_tree(text: str) -> dict:
    """Root and node hashes of one text.  The root is 32 hex digits; nodes are 64-bit numbers."""
    sections, paragraphs, phrases, open_section = [], [], [], []
    data = text.encode("utf-8", "surrogatepass")
    ends, start = phrase_ends(data), 0
    for line in data.split(b"\n") if text else ():
        # Bytes of earlier lines have no say, so equal lines have equal phrases.
        own = ends[bisect_right(ends, start + CUT_BYTES) : bisect_left(ends, start + len(line))]
        cuts = [start, *own, start + len(line)] if line else []
        leaves = [_digest(b"phrase", data[i : min(i + LONGEST_PHRASE, b)]) for a, b in pairwise(cuts) for i in range(a, b, LONGEST_PHRASE)]
        start += len(line) + 1
        phrases += leaves
        node = _digest(b"paragraph", b"".join(leaves))
        paragraphs.append(node)
        open_section.append(node)
        if not leaves or node[0] % SECTION_PARAGRAPHS == 0:
            sections.append(_digest(b"section", b"".join(open_section)))
            open_section = []
    if open_section:
        sections.append(_digest(b"section", b"".join(open_section)))
    return {
        "root": _digest(b"root", b"".join(sections)).hex(),
        "sections": _numbers(sections),
        "paragraphs": _numbers(paragraphs),
        "phrases": _numbers(phrases),
    }


@F.arrow_udf(_TREE)
def merkle_tree(text: pa.Array) -> pa.Array:
    """The tree of each text; null counts as empty."""
    return pa.array([build_tree(t.as_py() or "") for t in text], type=to_arrow_type(_TREE))


def likeness(a: Column, b: Column) -> Column:
    """Share of phrases that two trees have in common, from 0 to 1: 1 for equal texts, 0 for unrelated ones."""
    x, y = F.array_distinct(a["phrases"]), F.array_distinct(b["phrases"])
    shared = 2.0 * F.size(F.array_intersect(a["phrases"], b["phrases"])) / F.greatest(F.size(x) + F.size(y), F.lit(1))
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(shared)


def first_difference(a: Column, b: Column, level: str = "paragraphs") -> Column:
    """Index from 0 of the first node of ``level`` that differs; null for equal texts."""
    differs = F.zip_with(a[level], b[level], lambda x, y: ~x.eqNullSafe(y))
    return F.when(a["root"] != b["root"], F.array_position(differs, True) - 1)
