"""Readings of listed sites: names resolved to site ids, nearby sites, sources merged by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.columns import usable
from aeroframe.schema import POLLUTANTS

EARTH_RADIUS_KM = 6371.0


def with_site_id(rows: DataFrame, site_names: DataFrame) -> DataFrame:
    """Rows whose site equals a listed name exactly, with its ``site_id`` in place of ``site``."""
    names = site_names.select(F.col("name").alias("site"), "site_id")
    return rows.join(names, "site").drop("site")


def unlisted_sites(rows: DataFrame, site_names: DataFrame) -> DataFrame:
    """Site names that are not listed (NULL included) and their number of rows."""
    names = site_names.select(F.col("name").alias("site"))
    return rows.groupBy("site").agg(F.count(F.lit(1)).alias("n_rows")).join(names, "site", "left_anti")


def site_pairs_within(sites: DataFrame, km: float) -> DataFrame:
    """Pairs ``site_id, neighbour_id`` of different sites at most ``km`` apart on the globe.

    Sites are put into cubes a little wider than ``km``, so near ones lie in the
    same or an adjoining cube, at any latitude.  The join is on the cube, not
    on all pairs.  Sites without a usable position have no neighbours.
    """
    placed = sites.where(usable("latitude") & usable("longitude"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    size = km * 1.001 / EARTH_RADIUS_KM
    cube = [F.floor(c / size) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    placed = placed.select(
        "site_id", lat.alias("lat"), lon.alias("lon"), *[c.alias(k) for c, k in zip(cube, "xyz")]
    )
    around = placed.select(F.col("site_id").alias("neighbour_id"), F.col("lat").alias("lat2"),
                           F.col("lon").alias("lon2"), *"xyz")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    half = F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("lat2") * F.pow(
        F.sin((F.col("lon2") - F.col("lon")) / 2), 2
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    pairs = placed.join(around, list("xyz")).where("site_id != neighbour_id").where(distance <= km)
    return pairs.select("site_id", "neighbour_id")


def _best(measure: str) -> Column:
    """The value from the preferred source, then the latest arrival, then the largest."""
    rank = F.struct("preference", "received_at", F.col(measure).alias("value"))
    return F.max(F.when(usable(measure), rank))["value"].alias(measure)


def merge_sources(readings: DataFrame) -> DataFrame:
    """One row per ``site_id`` and ``datetime``; each measure from the greatest ``preference``."""
    return readings.groupBy("site_id", "datetime").agg(*[_best(m) for m in POLLUTANTS])
