"""Concentrations between the sites: a grid of cells, each estimated from the sites around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.columns import usable
from aeroframe.operators.listed_sites import EARTH_RADIUS_KM

CELL_DEGREES = 0.05
#: A site this near to a cell's centre, in km, is at the centre: coordinates are not exact below it.
AT_CENTRE_KM = 1e-6


def _centre(cell: str) -> Column:
    return CELL_DEGREES * (F.col(cell) + 0.5)


def _cells(low: Column, high: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / CELL_DEGREES).cast("int"), F.floor(high / CELL_DEGREES).cast("int")))


def cells_around(sites: DataFrame, km: float) -> DataFrame:
    """``site_id, lat_cell, lon_cell, distance`` of the cells whose centre lies within ``km`` of a site.

    Only the cells in the box around a site are looked at.  The box spans all longitudes
    where it holds a pole, and goes on from -180 degrees where it passes 180.
    Sites without a usable position have no cells.
    """
    placed = sites.where(usable("latitude") & usable("longitude")).select("site_id", "latitude", "longitude").distinct()
    reach = km * 1.001 / EARTH_RADIUS_KM
    lat, lon = F.col("latitude"), F.col("longitude")
    wide = F.when(
        F.abs(F.radians(lat)) + reach < F.lit(1.57), F.degrees(F.asin(F.sin(F.lit(reach)) / F.cos(F.radians(lat))))
    ).otherwise(F.lit(180.0 - CELL_DEGREES / 2))
    high = F.degrees(F.lit(reach))
    rows = placed.withColumn("lat_cell", _cells(F.greatest(lat - high, F.lit(-90.0)), F.least(lat + high, F.lit(89.99))))
    half_turn = round(180 / CELL_DEGREES)
    turned = F.pmod(F.col("lon_cell") + half_turn, F.lit(2 * half_turn)) - half_turn
    cells = rows.withColumn("lon_cell", _cells(lon - wide, lon + wide)).withColumn("lon_cell", turned.cast("int"))
    north, east = F.radians(_centre("lat_cell")), F.radians(_centre("lon_cell"))
    half = F.pow(F.sin((north - F.radians(lat)) / 2), 2) + F.cos(north) * F.cos(F.radians(lat)) * F.pow(
        F.sin((east - F.radians(lon)) / 2), 2
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return cells.select("site_id", "lat_cell", "lon_cell", distance.alias("distance")).where(F.col("distance") <= km).distinct()


def estimate_cells(means: DataFrame, cells: DataFrame) -> DataFrame:
    """Inverse-distance estimate per cell from ``site_id, pollutant, week, mean_value``.

    Each site weighs 1 / distance²; sites at the centre of a cell decide alone.  All sums are
    plain aggregates, so tasks add up their own rows before the shuffle.
    """
    central = F.col("distance") <= AT_CENTRE_KM
    weight = F.when(~central, 1 / (F.col("distance") * F.col("distance")))
    sums = means.join(cells, "site_id").groupBy("pollutant", "week", "lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.avg(F.when(central, F.col("mean_value"))).alias("_central"),
        (F.sum(weight * F.col("mean_value")) / F.sum(weight)).alias("_around"),
    )
    return sums.select(
        "pollutant", "week", "lat_cell", "lon_cell", "n_sites", F.coalesce("_central", "_around").alias("estimate")
    )
