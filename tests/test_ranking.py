"""Distributed ranking equals a brute-force ranking, for many partitions and skewed groups."""

import random

from pyspark.sql import functions as F

from aeroframe.operators.ranking import rank_rows


def test_rank_rows_matches_sorted_positions(spark):
    rng = random.Random(7)
    # Made-up rows: one group holds most of them, with many ties on the score.
    rows = [("big" if i % 5 else rng.choice(["a", "b", None]), f"s{i:05d}", rng.randint(0, 4)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, site string, score int").repartition(7)
    got = {(r.g, r.site): r.rank for r in rank_rows(df, "g", [F.desc("score"), F.asc_nulls_first("site")]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        want.update({(g, r[1]): i + 1 for i, r in enumerate(members)})
    assert got == want
