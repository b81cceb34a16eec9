"""A third of all rows in one group of copies and another third at one site: results stay whole."""

import collections
import datetime as dt
import math

from aeroframe.operators import quality, selection, weekly
from aeroframe.schema import READINGS_SCHEMA

BASE = dt.datetime(2024, 3, 4)


def skewed_rows(n=3000):
    # Made-up readings: every third row is the same copy, every third another
    # reading of one busy site, the rest spread over seven sites.
    rows = []
    copy = (BASE, "Hot Copy Site", 12.5, None, float("nan"))
    for i in range(n):
        if i % 3 == 0:
            rows.append(copy)
        elif i % 3 == 1:
            rows.append((BASE + dt.timedelta(seconds=17 * i), "Busy Site", float(i % 40), 20.0, None))
        else:
            rows.append((BASE + dt.timedelta(hours=i % 500), f"Site {i % 7}", float(i % 9), None, 3.0))
    return rows


def key(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def test_duplicates_and_dedupe_with_a_huge_copy_group(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, READINGS_SCHEMA).repartition(8)
    report = {(r.site, r.datetime): r for r in quality.duplicate_report(df).collect()}
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r[1], r[0])].append(tuple(key(v) for v in r[2:]))
    want = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) > 1}
    assert {k: (r.n_rows, r.n_versions) for k, r in report.items()} == want
    deduped = quality.dedupe_exact(df).collect()
    assert len(deduped) == len({tuple(key(v) for v in r) for r in rows})


def test_weekly_counts_with_a_hot_site(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, READINGS_SCHEMA).repartition(8)
    w = weekly.weekly_stats(selection.to_long(df, ["pm25"])).collect()
    usable = [r for r in rows if r[2] is not None and not math.isnan(r[2])]
    assert sum(r.n_readings for r in w) == len(usable)
    total = sum(r.mean_value * r.n_readings for r in w)
    assert math.isclose(total, sum(r[2] for r in usable))
