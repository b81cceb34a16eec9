"""Downsampling sorts one pollutant's values at a time."""

from aeroframe.operators import downsample
from aeroframe.plans import rollups


def test_pollutants_are_taken_one_by_one(spark, sf0001, monkeypatch):
    taken, real = [], downsample.downsample_series

    def spy(long, bucket):
        taken.append([r["pollutant"] for r in long.select("pollutant").distinct().collect()])
        return real(long, bucket)

    monkeypatch.setattr(downsample, "downsample_series", spy)
    rollups.series_downsample(spark, sf0001)
    assert sorted(taken) == [["no2"], ["pm10"], ["pm25"]]
