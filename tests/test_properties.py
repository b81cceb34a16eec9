"""Properties of the weekly, overall and rollup figures on generated readings."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aeroframe.operators import kpis, rollup, selection, thresholds, weekly
from aeroframe.schema import READINGS_SCHEMA
from tests.fixtures import bands_df, guidelines_df

BASE = dt.datetime(2024, 1, 1)
value = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.floats(min_value=-5, max_value=1200, allow_nan=False).map(lambda v: round(v, 3)),
)
reading = st.tuples(
    st.integers(min_value=0, max_value=40 * 24).map(lambda h: BASE + dt.timedelta(hours=h)),
    st.sampled_from(["Alder", "Birch", "Birch ", None]),
    value,
    value,
    value,
)
readings = st.lists(reading, min_size=0, max_size=60)
SETTINGS = settings(
    max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def usable(v):
    return v is not None and not math.isnan(v)


@SETTINGS
@given(rows=readings)
def test_weekly_counts_add_up_and_kpis_agree(spark, rows):
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    long = selection.select_readings(df, ["pm25", "pm10", "no2"], (), "2024-01-01", "2024-02-28")
    w = weekly.weekly_stats(long).collect()
    k = {r.pollutant: r for r in kpis.kpi_summary(long, guidelines_df(spark)).collect()}
    for i, p in enumerate(["pm25", "pm10", "no2"]):
        vals = [r[2 + i] for r in rows if usable(r[2 + i])]
        assert sum(r.n_readings for r in w if r.pollutant == p) == len(vals)
        if not vals:
            assert p not in k
            continue
        assert math.isclose(k[p].mean_value, sum(vals) / len(vals), rel_tol=1e-9, abs_tol=1e-9)
        assert k[p].min_value == min(vals) and k[p].max_value == max(vals)
        weeks = [r for r in w if r.pollutant == p]
        assert k[p].exceedance_weeks == sum(r.mean_value > k[p].guideline for r in weeks)


@SETTINGS
@given(rows=readings)
def test_rollup_reproduces_weekly(spark, rows):
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    long = selection.to_long(df)
    direct = {(r.pollutant, r.week): r for r in weekly.weekly_stats(long).collect()}
    daily = rollup.daily_rollup(long)
    via = {(r.pollutant, r.week): r for r in rollup.weekly_trend_from_daily(daily, guidelines_df(spark)).collect()}
    assert direct.keys() == via.keys()
    for key, a in direct.items():
        b = via[key]
        assert (a.n_readings, a.min_value, a.max_value) == (b.n_readings, b.min_value, b.max_value)
        assert math.isclose(a.mean_value, b.mean_value, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(rows=readings)
def test_empty_site_list_is_no_filter_and_classify_keeps_rows(spark, rows):
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    everything = selection.to_long(df).count()
    assert selection.select_readings(df, sites=[]).count() == everything
    assert selection.select_readings(df, sites=None).count() == everything
    wide = df.unpivot(["datetime", "site"], ["pm25", "pm10", "no2"], "pollutant", "value")
    assert thresholds.classify(wide, "value", bands_df(spark)).count() == 3 * len(rows)
