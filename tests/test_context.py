"""Pollutant context as flat rows and as ordered lists."""

from aeroframe.operators import report


def notes_df(spark):
    # Made-up note texts for the test.
    rows = [
        ("pm25", "source", 2, "Traffic", "Exhaust."),
        ("pm25", "source", 1, "Stoves", "Wood."),
        ("pm25", "explain", 1, "What", "Fine dust."),
        ("pm25", "impact", 1, "Cough", "Irritation."),
        ("no2", "explain", 1, "What", "A gas."),
    ]
    return spark.createDataFrame(rows, "pollutant string, kind string, position int, title string, detail string")


def kpis_df(spark):
    return spark.createDataFrame(
        [("pm25", 20.0), ("pm10", 30.0)], "pollutant string, mean_value double"
    )


def test_flat_context_repeats_kpi_rows(spark):
    rows = report.with_context(kpis_df(spark), notes_df(spark)).collect()
    assert sorted((r.pollutant, r.kind, r.position) for r in rows if r.kind) == [
        ("pm25", "explain", 1), ("pm25", "impact", 1), ("pm25", "source", 1), ("pm25", "source", 2)
    ]
    assert [(r.pollutant, r.kind) for r in rows if r.pollutant == "pm10"] == [("pm10", None)]


def test_context_lists_are_ordered_and_empty_when_missing(spark):
    rows = {r.pollutant: r for r in report.with_context_lists(kpis_df(spark), notes_df(spark)).collect()}
    assert set(rows) == {"pm25", "pm10"}
    assert [n.title for n in rows["pm25"].sources] == ["Stoves", "Traffic"]
    assert [n.title for n in rows["pm25"].explain] == ["What"]
    assert rows["pm10"].sources == [] and rows["pm10"].impacts == []
