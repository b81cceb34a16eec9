"""The sampled trend stays within its error bounds; downsampling equals a brute force."""

import datetime as dt
import math
import os

import pandas as pd

from aeroframe.operators import downsample
from aeroframe.plans import reference_sql, rollups
from tests.support import duckdb_rows


def test_sampled_weekly_trend_within_bounds(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    est = {(r.pollutant, r.week): r for r in rollups.sampled_weekly_trend(spark, data_dir).collect()}
    exact_sql = reference_sql("weekly_all_pollutants").replace(
        "count(*) AS n_readings", "count(*) AS n_readings, stddev_pop(value) AS sd"
    )
    cols, rows = duckdb_rows(data_dir, exact_sql)
    assert rows
    for row in rows:
        r = dict(zip(cols, row))
        key = (r["pollutant"], r["week"])
        n = r["n_readings"]
        if n > 1000:
            assert key in est
        if key not in est:
            continue
        e = est[key]
        assert abs(e.n_sampled - 0.1 * n) <= 5 * math.sqrt(0.09 * n)
        assert abs(e.mean_estimate - r["mean_value"]) <= 5 * r["sd"] / math.sqrt(e.n_sampled) + 1e-9


def test_downsample_matches_brute_force(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(300):
        t = base + dt.timedelta(minutes=37 * i)
        rows.append((t, "A" if i % 3 else "B", "pm25", float((i * 7) % 50) - 3.0))
    rows.append((base + dt.timedelta(hours=5), None, "pm25", 1.0))
    df = spark.createDataFrame(rows, "datetime timestamp_ntz, site string, pollutant string, value double")
    got = downsample.downsample_series(df, "6 hours").toPandas()

    pdf = pd.DataFrame(rows, columns=["datetime", "site", "pollutant", "value"])
    pdf["bucket_start"] = pdf["datetime"].dt.floor("6h")
    pdf["site"] = pdf["site"].fillna("~null")
    want = []
    for (site, pol, b), g in pdf.groupby(["site", "pollutant", "bucket_start"]):
        g = g.sort_values("datetime")
        want.append((site, pol, b, len(g), g.value.mean(), g.value.min(), g.value.max(),
                     g.datetime.iloc[0], g.value.iloc[0], g.datetime.iloc[-1], g.value.iloc[-1]))
    got["site"] = got["site"].fillna("~null")
    got_rows = sorted(
        tuple(r) for r in got[["site", "pollutant", "bucket_start", "n_readings", "mean_value",
                               "min_value", "max_value", "first_time", "first_value", "last_time",
                               "last_value"]].itertuples(index=False)
    )
    want = sorted(want)
    assert len(got_rows) == len(want)
    for g, w in zip(got_rows, want):
        assert g[:4] == w[:4]
        assert all(math.isclose(a, b) for a, b in zip(g[4:7], w[4:7]))
        assert pd.Timestamp(g[7]) == pd.Timestamp(w[7]) and g[8] == w[8]
        assert pd.Timestamp(g[9]) == pd.Timestamp(w[9]) and g[10] == w[10]
    assert sum(r[3] for r in got_rows) == len(rows)
