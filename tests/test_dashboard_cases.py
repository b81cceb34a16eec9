"""Weekly and overall figures on hand-computed cases."""

import datetime as dt
import math

import pytest

from aeroframe.operators import catalog, kpis, selection, thresholds, weekly
from tests.fixtures import guidelines_df, readings_df

D = dt.date


def weekly_rows(spark, pollutant, sites, start, end, include_end_day=True):
    long = selection.select_readings(
        readings_df(spark), [pollutant], sites, start, end, include_end_day
    )
    w = weekly.weekly_stats(long).orderBy("week").collect()
    k = kpis.kpi_summary(long, guidelines_df(spark)).collect()
    return [(r.week, r.mean_value, r.min_value, r.max_value, r.n_readings) for r in w], [
        (r.mean_value, r.min_value, r.max_value, r.exceedance_weeks) for r in k
    ]


CASES = {
    "pooled_with_gap_nan_negative": (
        ("pm25", ["Alder", "Birmingham"], "2024-01-01", "2024-01-23", True),
        [(D(2024, 1, 1), 15, 10, 25, 3), (D(2024, 1, 8), 40, 40, 40, 1), (D(2024, 1, 22), 17.5, -1, 36, 2)],
        [(20, -1, 40, 2)],
    ),
    "end_day_excluded_drops_midnight": (
        ("pm25", ["Alder", "Birmingham"], "2024-01-01", "2024-01-23", False),
        [(D(2024, 1, 1), 15, 10, 25, 3), (D(2024, 1, 8), 40, 40, 40, 1), (D(2024, 1, 22), -1, -1, -1, 1)],
        [(16.8, -1, 40, 1)],
    ),
    "empty_site_list_means_all": (
        ("pm25", [], "2024-01-08", "2024-01-14", True),
        [(D(2024, 1, 8), 21, 2, 40, 2)],
        [(21, 2, 40, 1)],
    ),
    "every_value_missing": (
        ("no2", ["Alder", "Birmingham"], "2024-01-01", "2024-01-23", True),
        [],
        [],
    ),
    "week_spanning_two_years": (
        ("pm25", ["Cedar"], "2024-12-30", "2025-01-01", True),
        [(D(2024, 12, 30), 100, 50, 150, 2)],
        [(100, 50, 150, 1)],
    ),
}


def close(a, b):
    return all(
        (x == y) if not isinstance(x, float) and not isinstance(y, float) else math.isclose(x, y)
        for x, y in zip(a, b)
    )


@pytest.mark.parametrize("case", sorted(CASES))
def test_weekly_and_kpis(spark, case):
    args, want_weeks, want_kpis = CASES[case]
    got_weeks, got_kpis = weekly_rows(spark, *args)
    assert len(got_weeks) == len(want_weeks)
    assert all(close(g, w) for g, w in zip(got_weeks, want_weeks))
    assert len(got_kpis) == len(want_kpis)
    assert all(close(g, w) for g, w in zip(got_kpis, want_kpis))


def test_mean_equal_to_guideline_is_not_an_exceedance(spark):
    long = selection.select_readings(
        readings_df(spark), ["pm25"], ["Alder", "Birmingham"], "2024-01-01", "2024-01-07"
    )
    flagged = thresholds.flag_exceedances(weekly.weekly_stats(long), guidelines_df(spark)).collect()
    assert [(r.mean_value, r.exceeds) for r in flagged] == [(15.0, False)]


def test_unknown_pollutant_is_rejected(spark):
    with pytest.raises(ValueError):
        selection.select_readings(readings_df(spark), ["so2"])
    with pytest.raises(ValueError):
        selection.select_readings(readings_df(spark), ["pm25; DROP"])


def test_site_list_binary_order_null_first(spark):
    rows = [(dt.datetime(2024, 1, 1), s, 1.0, 1.0, 1.0) for s in ["b", "B", None, "a ", "a", "é", "a"]]
    got = [r.site for r in catalog.site_list(readings_df(spark, rows)).collect()]
    assert got == [None, "B", "a", "a ", "b", "é"]


def test_default_site_rules(spark):
    df = readings_df(spark)
    assert [r.site for r in catalog.default_site(df, "Birmingham").collect()] == ["Birmingham"]
    assert [r.site for r in catalog.default_site(df, "Nowhere").collect()] == ["Alder"]
    with_null = readings_df(spark, [(dt.datetime(2024, 1, 1), None, 1.0, 1.0, 1.0), (dt.datetime(2024, 1, 1), "Z", 1.0, 1.0, 1.0)])
    assert [r.site for r in catalog.default_site(with_null, "Nowhere").collect()] == [None]
    assert catalog.default_site(readings_df(spark, []), "Birmingham").collect() == []


def test_date_bounds_floor_inversion_and_empty(spark):
    df = readings_df(spark)
    assert tuple(catalog.date_bounds(df).collect()[0]) == (D(2024, 1, 1), D(2025, 1, 1))
    assert tuple(catalog.date_bounds(df, "2024-01-05").collect()[0]) == (D(2024, 1, 5), D(2025, 1, 1))
    assert tuple(catalog.date_bounds(df, "2026-01-01").collect()[0]) == (D(2026, 1, 1), D(2025, 1, 1))
    assert tuple(catalog.date_bounds(readings_df(spark, [])).collect()[0]) == (None, None)
