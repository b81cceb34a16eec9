"""A pollutant that only newer files hold, with its own guideline and bands, in the usual jobs."""

import datetime as dt

import pytest

from aeroframe.plans import dashboard, rollups


@pytest.fixture()
def dataset(spark, scratch):
    """Made-up readings: a file without so2 and one with it."""
    old = "SELECT timestamp_ntz'2024-01-01 05:00' datetime, 'A' site, 1D pm25, 2D pm10, 3D no2"
    new = "SELECT * FROM VALUES (timestamp_ntz'2024-01-08', 'A', 1D, 2D, 3D, 30D), (timestamp_ntz'2024-01-15', 'A', 1D, 2D, 3D, 10D), (timestamp_ntz'2024-01-16', 'B', 1D, 2D, 3D, double('NaN')) AS t(datetime, site, pm25, pm10, no2, so2)"
    spark.sql(old).write.parquet(f"{scratch}/air_quality.parquet")
    spark.sql(new).write.mode("append").parquet(f"{scratch}/air_quality.parquet")
    spark.sql("SELECT 'so2' pollutant, 20D guideline").write.parquet(f"{scratch}/guidelines.parquet")
    bands = "SELECT 'so2' pollutant, 0D low, 25D high, 'Fine' status, '#000001' color"
    spark.sql(bands).write.parquet(f"{scratch}/status_bands.parquet")
    return scratch


def test_usual_jobs_take_a_further_pollutant(spark, dataset):
    where = {"pollutants": ["so2"], "sites": ["A"]}
    assert [tuple(r) for r in dashboard.kpi_summary(spark, dataset, **where).collect()] == [("so2", 20, 10, 30, 20, 1)]
    weeks = {r["week"].day: r["status"] for r in dashboard.weekly_status(spark, dataset, **where).collect()}
    assert weeks == {8: "Unknown", 15: "Fine"}
    rows = rollups.pollutant_dashboard(spark, dataset, ["no2", "so2"]).orderBy("pollutant", "week").collect()
    assert [(r["pollutant"], r["week"].day, r["n_readings"], r["exceeds"], r["status"], r["overall_mean"]) for r in rows] == [
        ("no2", 1, 1, None, "Unknown", 3), ("no2", 8, 1, None, "Unknown", 3), ("no2", 15, 2, None, "Unknown", 3),
        ("so2", 8, 1, True, "Unknown", 20), ("so2", 15, 1, False, "Fine", 20),
    ]
    assert rows[0]["week"] == dt.date(2024, 1, 1)


def test_a_pollutant_that_no_file_holds_is_an_error(spark, dataset):
    with pytest.raises(ValueError, match="'o3'"):
        dashboard.kpi_summary(spark, dataset, pollutants=["o3"])
