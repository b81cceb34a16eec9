"""Rolling means against a plain version."""

import datetime as dt
import random

import pytest

from aeroframe.functions.columns import hours_since_epoch
from aeroframe.operators.rolling import rolling_means


def test_rolling_means_match_a_plain_version(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    rows = [(s, "no2", start + dt.timedelta(hours=h), rng.uniform(1, 9), rng.randint(1, 3)) for s in ("a", None) for h in rng.sample(range(90), 50)]
    table = spark.createDataFrame(rows, "site string, pollutant string, hour timestamp_ntz, total_value double, n_readings bigint")
    found = {(r[0], r[2]): r[3:] for r in rolling_means(table, hours_since_epoch("hour")).collect()}
    assert len(found) == len(rows)
    for site, _, hour, *_ in rows:
        near = [r for r in rows if r[0] == site and dt.timedelta(0) <= hour - r[2] < dt.timedelta(hours=24)]
        n = sum(r[4] for r in near)
        assert found[site, hour] == (n, pytest.approx(sum(r[3] for r in near) / n))
