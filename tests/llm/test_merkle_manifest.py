"""The dataset tree against a plain version that builds whole levels."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from aeroframe.llm import merkle_manifest
from aeroframe.llm.merkle_manifest import add_witnesses, fold, row_digest


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _root(nodes, siblings):
    """The root of ``nodes`` (lists of leaves under them, and digests); adds to each leaf's siblings."""
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for leaves, digest in run:
                for leaf in leaves:
                    siblings[leaf] += "".join(d for other, d in run if other is not leaves)
        nodes = [(sum((x for x, _ in run), []), _digest("".join(d for _, d in run))) for run in runs]
    return nodes[0][1]


@pytest.mark.parametrize("block_levels", [1, 4])
def test_witnesses_match_a_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", block_levels)
    groups = ["de"] * 65 + ["en"] * 64 + [None] * 9 + ["é"] * 8 + ["z"] + [f"x{i}" for i in range(7)]
    rows = [(i * 7 % 160, g, None if i % 5 == 0 else f"téxt {i}", "old") for i, g in enumerate(groups)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, root string")
    leaf = row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    found = add_witnesses(docs.withColumn("leaf", leaf)).withColumn("siblings", F.concat_ws("", "witness.siblings"))
    found = {r["doc_id"]: r for r in found.withColumn("folded", fold(F.col("leaf"), F.col("witness"))).collect()}

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {i: _digest(field(i) + field(g) + field(t)) for i, g, t, _ in rows}
    siblings, subroots = dict.fromkeys(leaves, ""), []
    for group in sorted(set(groups), key=lambda g: (g is not None, (g or "").encode())):
        own = sorted(i for i, g, *_ in rows if g == group)
        subroots.append((own, _root([([i], leaves[i]) for i in own], siblings)))
    root = _root(subroots, siblings)
    assert len(found) == len(rows)
    for own, subroot in subroots:
        for i in own:
            row = found[i]
            assert (row["leaf"], row["subroot"], row["root"], row["folded"]) == (leaves[i], subroot, root, root)
            assert row["siblings"] == siblings[i]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x", "a"), (1, "x", "a"), (None, None, "b")], "doc_id bigint, lang string, leaf string")
    docs = docs.withColumn("leaf", F.sha2("leaf", 256))
    rows = add_witnesses(docs).withColumn("folded", fold(F.col("leaf"), F.col("witness"))).collect()
    assert len(rows) == 3 and {r["folded"] for r in rows} == {rows[0]["root"]}
    assert add_witnesses(docs.limit(0)).count() == 0
