"""Versions of readings, the map between sites and day-ahead forecasts, on made-up rows with known answers."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from aeroframe.operators.area_map import cells_around, estimate_cells
from aeroframe.operators.forecast import days_ahead
from aeroframe.operators.history import known_at, reading_versions
from aeroframe.plans import feed, reports
from aeroframe.schema import FEED_SCHEMA, READINGS_SCHEMA
from tests.fixtures import NAN, ts

NOON = ts("2024-05-01 12:00:00")


def test_versions_follow_changes_only(spark):
    one, two, three, four = (ts(f"2024-05-01 {h}:00:00") for h in (13, 14, 15, 16))
    messages = [
        (4, one, NOON, "Alder", 1.0, NAN, None),
        (3, two, NOON, "Alder", 1.0, NAN, None),  # nothing new
        (2, three, NOON, "Alder", 2.0, NAN, None),
        (1, three, NOON, "Alder", 1.0, None, None),  # arrives with message 2 and comes first
        (5, four, NOON, "Alder", 1.0, NAN, None),  # back to the first values: a version all the same
        (6, one, NOON, None, 1.0, 1.0, 1.0),
        (7, one, None, "Alder", 1.0, 1.0, 1.0),
        (8, one, NOON, "alder", None, None, None),
    ]
    versions = reading_versions(spark.createDataFrame(messages, FEED_SCHEMA))
    rows = versions.orderBy("site", "version").select("site", "version", "message_id", "valid_from", "valid_to").collect()
    assert [tuple(r) for r in rows] == [
        ("Alder", 1, 4, one, three), ("Alder", 2, 1, three, three), ("Alder", 3, 2, three, four),
        ("Alder", 4, 5, four, None), ("alder", 1, 8, one, None),
    ]
    assert known_at(versions, "2024-05-01 12:59:59").count() == 0
    then = known_at(versions, three).where("site = 'Alder'").collect()
    assert [r["pm25"] for r in then] == [2.0]


def test_stored_history_answers_for_any_time(spark, odd, scratch):
    history = feed.reading_history(spark, odd, out_dir=f"{scratch}/h")
    now = feed.readings_known_at(spark, f"{scratch}/h", "2100-01-01")
    assert now.count() == history.where("valid_to is null").count() == history.select("site", "datetime").distinct().count()


def _km(a, b):
    (la, oa), (lb, ob) = (tuple(map(math.radians, p)) for p in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2))


def test_cells_match_a_search_of_the_whole_grid(spark):
    places = {1: (52.475, -1.875), 2: (52.3, -1.9), 3: (-10.0, 179.99), 4: (89.9, 20.0), 5: (None, 3.0), 6: (5.0, NAN)}
    table = spark.createDataFrame([(i, *p) for i, p in places.items()], "site_id long, latitude double, longitude double")
    found = {(r["site_id"], r["lat_cell"], r["lon_cell"]) for r in cells_around(table.union(table), 20.0).collect()}
    expected = set()
    for site, place in list(places.items())[:4]:
        near = math.floor(place[0] / 0.05)
        for lat in range(max(near - 6, -1800), min(near + 7, 1800)):
            expected |= {(site, lat, lon) for lon in range(-3600, 3600) if _km(place, (0.05 * (lat + 0.5), 0.05 * (lon + 0.5))) <= 20}
    assert found == expected


def test_near_sites_weigh_more_and_a_site_at_the_centre_decides(spark):
    means = spark.createDataFrame([(1, 10.0), (2, 40.0)], "site_id long, mean_value double").select(
        "*", F.lit("no2").alias("pollutant"), F.lit(dt.date(2024, 1, 1)).alias("week")
    )
    cells = [(1, 0, 0, 1.0), (2, 0, 0, 2.0), (1, 0, 1, 3.0), (1, 0, 2, 0.0), (2, 0, 2, 1.0)]
    found = estimate_cells(means, spark.createDataFrame(cells, "site_id long, lat_cell int, lon_cell int, distance double"))
    assert {(r["lon_cell"], r["n_sites"]): r["estimate"] for r in found.collect()} == {
        (0, 2): pytest.approx(16.0), (1, 1): pytest.approx(10.0), (2, 2): pytest.approx(10.0)
    }


def test_a_row_for_the_day_after_each_mean(spark):
    day = dt.date(2024, 2, 27)
    means = [(None, "no2", day + dt.timedelta(i), float(i)) for i in (0, 1, 3)]
    rows = days_ahead(spark.createDataFrame(means, "site string, pollutant string, day date, mean_value double"))
    assert [(r["day"].isoformat(), r["previous_mean"], r["actual_mean"]) for r in rows.orderBy("day").collect()] == [
        ("2024-02-28", 0.0, 1.0), ("2024-02-29", 1.0, None), ("2024-03-02", 3.0, None)
    ]


def _forecasts(spark, folder, rows, **choices):
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(f"{folder}/air_quality.parquet")
    return {(r["site"], r["pollutant"], r["day"]): r["forecast"] for r in reports.next_day_forecast(spark, folder, **choices).collect()}


def test_later_readings_do_not_change_a_forecast(spark, scratch):
    rng = random.Random(2)
    start, cut = ts("2024-08-01 09:00:00"), dt.date(2025, 1, 20)
    rows = [(start + dt.timedelta(d), s, rng.uniform(5, 50), 9999.0, -1.0) for d in range(200) for s in ("Alder", None)]
    changed = [(t, s, 900.0 if t.date() >= cut else a, b, c) for t, s, a, b, c in rows]
    before = _forecasts(spark, f"{scratch}/a", rows, out_dir=f"{scratch}/out")
    after = _forecasts(spark, f"{scratch}/b", changed)
    assert {k[1] for k in before} == {"pm25"} and min(k[2] for k in before) == dt.date(2025, 1, 1)
    early = [k for k in before if k[2] <= cut]
    assert len(early) == 40 and all(before[k] == pytest.approx(after[k]) for k in early)
    again = _forecasts(spark, f"{scratch}/c", rows, model=f"{scratch}/out/model")
    assert again == before


def test_forecasts_beat_the_day_before(spark, sf001):
    errors = reports.next_day_forecast(spark, sf001).where("actual_mean is not null").groupBy("pollutant").agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("forecast") - F.col("actual_mean"))).alias("ours"),
        F.avg(F.abs(F.col("previous_mean") - F.col("actual_mean"))).alias("same"),
    ).collect()
    print(errors)
    assert len(errors) == 3 and all(r["ours"] < r["same"] for r in errors)
