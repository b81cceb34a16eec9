"""Percentiles from the stored summary against the sorted readings."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aeroframe.operators import selection
from aeroframe.plans import common, rollups
from aeroframe.sources.storage import job_dir


def _check(rows, long):
    """Every percentile is at most 1% of the period's values away from its place."""
    day = long["datetime"].dt.normalize()
    starts = {"week": day - pd.to_timedelta(day.dt.weekday, "D"), "month": day.dt.to_period("M").dt.start_time, "year": day.dt.to_period("Y").dt.start_time}
    seen = 0
    for period, start in starts.items():
        for (pollutant, start_day), values in long["value"].groupby([long["pollutant"], start]):
            row = rows[(pollutant, period, start_day.date())]
            assert row["n_readings"] == len(values)
            for name, share in (("p50", 0.5), ("p90", 0.9), ("p98", 0.98)):
                assert np.mean(values < row[name]) <= share + 0.01 and np.mean(values <= row[name]) >= share - 0.01
            seen += 1
    assert seen == len(rows)


@pytest.mark.parametrize("sites", [(), common.SELECTED_SITES[:1]])
def test_percentiles_lie_within_the_error(spark, sf001, sites):
    path = f"{job_dir(spark, 'percentile-test')}/summary"
    rollups.build_daily_distributions(spark, sf001, path)
    found = rollups.period_percentiles(spark, sf001, sites=sites, summary_path=path).collect()
    long = selection.select_readings(common.readings(spark, sf001), ["pm25", "pm10", "no2"], sites)
    long = long.select(F.col("datetime").cast("string").alias("datetime"), "pollutant", "value").toPandas()
    _check({(r["pollutant"], r["period"], r["start_day"]): r for r in found}, long.assign(datetime=pd.to_datetime(long["datetime"], format="ISO8601")))
