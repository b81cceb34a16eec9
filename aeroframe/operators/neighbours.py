"""Sites compared with those near them, neighbourhood by neighbourhood."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])


def neighbourhoods(near: DataFrame) -> DataFrame:
    """``area, site_id, near_ids``: the sites of each area that ``site_id`` is near to, itself included.

    ``near`` holds pairs ``site_id, neighbour_id``, both ways.  A site's area is named by the smallest site
    near it.  Sites close together mostly share one, so a site is near to few areas however densely
    sites lie, and its data has to be sent to few places instead of to every neighbour.
    """
    itself = near.select("site_id", F.col("site_id").alias("neighbour_id"))
    reach = near.select("site_id", "neighbour_id").union(itself).distinct()
    areas = reach.groupBy("site_id").agg(F.min("neighbour_id").alias("area"))
    near_ids = F.collect_list("site_id").alias("near_ids")
    return reach.join(areas, "site_id").groupBy("area", "neighbour_id").agg(near_ids).withColumnRenamed("neighbour_id", "site_id")


def rows_near(table: pa.Table) -> dict[int, np.ndarray]:
    """For each site of an area, the rows of ``table`` (``near_ids``) that are near it."""
    sizes = pc.list_value_length(table["near_ids"]).to_numpy()
    sites, rows = pc.list_flatten(table["near_ids"]).to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(sites, kind="stable")
    found, starts = np.unique(sites[order], return_index=True)
    return dict(zip(found.tolist(), np.split(rows[order], starts[1:])))


def _area_medians(table: pa.Table) -> pa.Table:
    """The daily means of an area's sites beside the medians of the sites near each."""
    sizes = pc.list_value_length(table["days"]).to_numpy()
    days, column = np.unique(pc.list_flatten(table["days"]).to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    values, known = np.full((len(sizes), len(days)), np.nan), np.zeros((len(sizes), len(days)), bool)
    values[row, column], known[row, column] = pc.list_flatten(table["means"]).to_numpy(), True
    number = {site: i for i, site in enumerate(table["site_id"].to_pylist())}
    parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0))]
    for site, rows in rows_near(table).items():
        own = number.get(site)
        others = rows[rows != own]
        if own is None or not len(others):
            continue
        counts = known[others].sum(axis=0)
        at = np.flatnonzero(known[own] & (counts > 0))
        # Unknown values are NaN and sort last.
        ordered, n, i = np.sort(values[np.ix_(others, at)], axis=0), counts[at], np.arange(len(at))
        medians = 0.5 * ordered[(n - 1) // 2, i] + 0.5 * ordered[n // 2, i]
        parts.append((np.full(len(at), site), days[at], values[own, at], n, medians))
    columns = [np.concatenate(c) for c in zip(*parts)]
    pollutants = pa.repeat(table["pollutant"][0], len(columns[0]))
    arrays = [pa.array(columns[0], pa.int64()), pollutants, pa.array(columns[1], pa.int32()), *map(pa.array, columns[2:])]
    return pa.table(arrays, ["site_id", "pollutant", "day", "site_mean", "n_neighbours", "neighbour_median"])


def neighbour_medians(means: DataFrame, near: DataFrame) -> DataFrame:
    """Daily ``means`` (``site_id, pollutant, day, mean_value``) beside the median of the ``near`` sites.

    A series has one value a day, so it travels as one row.  Each is sent once to every neighbourhood
    that it takes part in.
    """
    point = F.struct(F.unix_date("day").alias("day"), "mean_value")
    series = means.where("day IS NOT NULL").groupBy("site_id", "pollutant").agg(F.collect_list(point).alias("points"))
    sent = series.join(neighbourhoods(near), "site_id").select(
        "area", "pollutant", "site_id", "near_ids", F.col("points.day").alias("days"), F.col("points.mean_value").alias("means")
    )
    schema = "site_id bigint, pollutant string, day int, site_mean double, n_neighbours bigint, neighbour_median double"
    compared = sent.groupBy("area", "pollutant").applyInArrow(_area_medians, schema)
    return compared.withColumn("day", F.date_from_unix_date("day"))
