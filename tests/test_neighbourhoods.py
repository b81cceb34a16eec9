"""Sites beside those near them: medians against a plain version, and how often data is sent."""

import datetime as dt
import random
import statistics

from aeroframe.operators.neighbours import neighbour_medians, neighbourhoods

PAIR = "site_id bigint, neighbour_id bigint"


def test_medians_match_a_plain_comparison(spark):
    rng = random.Random(4)
    near = {(a, b) for a in range(14) for b in range(14) if a != b and abs(a - b) <= 3 and max(a, b) != 7}
    first = dt.date(2024, 1, 1)
    means = {(s, p, first + dt.timedelta(rng.randrange(9))): rng.uniform(1, 50) for s in range(14) for p in ("no2", "pm10") for _ in range(8)}
    expected = []
    for (site, p, day), mean in means.items():
        others = [v for (t, q, d), v in means.items() if (q, d) == (p, day) and (site, t) in near]
        if others:
            expected.append((site, p, day, mean, len(others), statistics.median(others)))
    table = spark.createDataFrame([(*k, v) for k, v in means.items()], "site_id bigint, pollutant string, day date, mean_value double")
    found = neighbour_medians(table, spark.createDataFrame(sorted(near), PAIR)).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_sites_are_sent_to_few_places_however_dense(spark):
    pairs = spark.createDataFrame([(a, b) for a in range(60) for b in range(60) if a != b], PAIR)
    assert neighbourhoods(pairs).count() == 60
