"""Faults, episodes and name matches against plain versions that look at every possibility."""

import datetime as dt
import itertools
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeroframe.operators.changes import best_cuts, level_changes
from aeroframe.operators.episodes import episode_days, episodes
from aeroframe.operators.name_matches import similar_sites
from aeroframe.plans import common, listed_sites

DAY = dt.date(2024, 1, 1)


def test_best_cuts_match_all_combinations():
    rng = np.random.default_rng(3)
    for _ in range(30):
        levels = rng.normal(size=14) + np.repeat(rng.normal(size=2) * 3, 7)

        def worth(cuts):
            return sum(((p - p.mean()) ** 2).sum() + 2 for p in np.split(levels, cuts))

        options = [c for n in range(5) for c in itertools.combinations(range(3, 12), n) if all(b - a >= 3 for a, b in itertools.pairwise([0, *c, 14]))]
        assert worth(best_cuts(levels, 2.0, 3)) == pytest.approx(min(map(worth, options)))


def test_planted_jumps_are_found_and_steady_series_give_none(spark):
    """Made-up series: site 1 doubles after 60 days, site 2 is steady, site 3 is short."""
    rng = random.Random(1)
    rows = []
    for site, days in ((1, 120), (2, 120), (3, 40)):
        for i in range(days):
            factor = 2 if (site == 1 and i >= 60) or (site == 3 and i >= 20) else 1
            rows.append((site, "no2", DAY + dt.timedelta(2 * i), factor * 10 * rng.uniform(0.9, 1.1), 10.0))
    rows += [(2, "no2", DAY - dt.timedelta(1), 0.0, 10.0), (2, "no2", DAY - dt.timedelta(2), 5.0, -1.0)]
    compared = spark.createDataFrame(rows, "site_id bigint, pollutant string, day date, site_mean double, neighbour_median double")
    (found,) = level_changes(compared).collect()
    assert (found["site_id"], found["change_day"]) == (1, DAY + dt.timedelta(120))
    assert found["change_factor"] == pytest.approx(2, rel=0.05)
    scaled = level_changes(compared.withColumn("site_mean", F.col("site_mean") * 7)).collect()
    assert [r["change_day"] for r in scaled] == [found["change_day"]]


def test_episodes_match_a_search_over_all_pairs(spark):
    rng = random.Random(8)
    near = {(a, b) for a, b in itertools.permutations(range(12), 2) if abs(a - b) == 1 and max(a, b) != 6}
    days = sorted({(p, s, rng.randrange(60)) for p in ("no2", "pm10") for s in range(12) for _ in range(14)})
    rows = [(p, s, DAY + dt.timedelta(d), float(rng.randint(50, 60))) for p, s, d in days]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(group, 2):
        (p, s, d, _), (q, t, e, _) = rows[i], rows[j]
        if p == q and abs((d - e).days) <= 1 and (s == t or (s, t) in near) and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    expected = []
    for g in set(group):
        own = [r for r, h in zip(rows, group) if h == g]
        peak = min(own, key=lambda r: (-r[3], r[2], r[1]))
        expected.append((peak[0], peak[2], peak[1], min(r[2] for r in own), max(r[2] for r in own), len({r[1] for r in own}), len(own), peak[3]))
    table = spark.createDataFrame(rows, "pollutant string, site_id bigint, day date, mean_value double")
    pairs = spark.createDataFrame(sorted(near), "site_id bigint, neighbour_id bigint")
    assert sorted(map(tuple, episodes(episode_days(table, pairs)).collect())) == sorted(expected)
    assert episodes(episode_days(table.limit(0), pairs)).count() == 0


def _groups(text):
    words = unicodedata.normalize("NFC", text).lower().replace("\t", " ").replace("\n", " ").split(" ")
    text = " " + " ".join(w for w in words if w) + " "
    return {text[i : i + 3] for i in range(len(text) - 2)}


def test_matches_equal_a_comparison_with_every_site(spark):
    rng = random.Random(5)
    parts = ["Holworth", "Green", "Road", "Roadside", "Côte", "Ŵyre", "Kerb", "North", "A1", "x"]
    spellings = [(i % 60, " ".join(rng.choices(parts, k=rng.randint(1, 3)))) for i in range(90)]
    names = ["holworth  GREEN", "Côte", "\troad ", "Zzz", "", "  ", "Grene Rodside", "Norht Kerb A1", *(" ".join(rng.choices(parts, k=4)) for _ in range(20))]
    expected = []
    for name in set(names):
        best = {}
        for site, spelling in spellings:
            a, b = _groups(name), _groups(spelling)
            best[site] = max(best.get(site, 0), len(a & b) / max(len(a | b), 1))
        ranked = sorted((-s, site) for site, s in best.items() if s)[:3]
        expected += [(name, i + 1, site, pytest.approx(-s)) for i, (s, site) in enumerate(ranked)]
    table = spark.createDataFrame([(n,) for n in set(names)], "name string")
    found = similar_sites(table, spark.createDataFrame(spellings, "site_id bigint, spelling string")).collect()
    assert sorted(map(tuple, found)) == sorted(expected, key=lambda r: r[:3])


def test_jobs_run_on_odd_tables(spark, odd, scratch):
    assert listed_sites.instrument_faults(spark, odd).columns == ["site_id", "pollutant", "change_day", "change_factor"]
    found = listed_sites.pollution_episodes(spark, odd, out_dir=f"{scratch}/e")
    members = spark.read.parquet(f"{scratch}/e/episode_days")
    assert found.agg(F.sum("n_site_days")).first()[0] == members.count() > 0
    matches = listed_sites.unlisted_site_matches(spark, odd, out_dir=f"{scratch}/m")
    listed = {r["name"] for r in common.site_names(spark, odd).collect()}
    assert matches.count() and not listed & {r["name"] for r in matches.collect()}
