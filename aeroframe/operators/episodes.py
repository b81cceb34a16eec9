"""Pollution episodes: days above a limit that hang together in space and time."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.functions.shipping import ship_by_value
from aeroframe.operators.neighbours import neighbourhoods, rows_near
from aeroframe.sources.storage import stored_table

ship_by_value(sys.modules[__name__])


def _day_runs(exceedances: DataFrame) -> DataFrame:
    """Adds ``run``: the first day of the successive days that a site is above the limit."""
    order = Window.partitionBy("pollutant", "site_id").orderBy("day")
    # Successive days less their number in order give the same date.
    rows = exceedances.withColumn("_island", F.date_sub("day", F.row_number().over(order)))
    return rows.withColumn("run", F.min("day").over(Window.partitionBy("pollutant", "site_id", "_island"))).drop("_island")


def _smallest_connected(links: DataFrame) -> DataFrame:
    """``node, episode``: the smallest node that each linked node is connected with; links go both ways.

    In every round a node takes the smallest label among its own and its neighbours', and then that
    of the node it is labelled with, so labels travel ever further.  Each round is stored.
    """
    spark = links.sparkSession
    links = stored_table(spark, links, "episode-links")
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("episode")).distinct()
    while True:
        near = links.join(labels, links["b"] == labels["node"]).groupBy("a").agg(F.min("episode").alias("least"))
        taken = labels.join(near, labels["node"] == near["a"]).select("node", F.least("episode", "least").alias("next"), "episode")
        onward = taken.select(F.col("node").alias("_node"), F.col("next").alias("_onward"))
        moved = taken.join(onward, taken["next"] == onward["_node"]).select(
            "node", F.col("_onward").alias("episode"), (F.col("_onward") != F.col("episode")).alias("moved")
        )
        moved = stored_table(spark, moved, "episode-labels")
        labels = moved.drop("moved")
        if not moved.where("moved").head(1):
            return labels


def _around(labels: np.ndarray) -> np.ndarray:
    """For each day the smallest label of that day, the one before and the one after."""
    least = labels.copy()
    least[1:] = np.minimum(least[1:], labels[:-1])
    least[:-1] = np.minimum(least[:-1], labels[1:])
    return least


def _area_links(table: pa.Table) -> pa.Table:
    """Links each run of an area's sites that touches others to the first of those it hangs together with."""
    sizes = pc.list_value_length(table["days"]).to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    day, run = (pc.list_flatten(table[c]).to_numpy().astype(np.int64) for c in ("days", "runs"))
    days, column = np.unique(day, return_inverse=True)
    # Successive days are next to each other, others have an empty column between them.
    column = np.cumsum(np.minimum(np.diff(days, prepend=days[0]), 2))[column]
    (rows, runs), node = np.unique(np.stack([row, run]), axis=1, return_inverse=True)
    none = len(rows)
    nodes = np.full((len(sizes), column.max() + 1), none)
    nodes[row, column] = node.ravel()
    number = {site: i for i, site in enumerate(table["site_id"].to_pylist())}
    near = [(number[site], members) for site, members in rows_near(table).items() if site in number]
    labels, before = np.arange(none + 1), None
    while before is None or (labels != before).any():
        before = labels.copy()
        for own, members in near:
            np.minimum.at(labels, nodes[own], _around(labels[nodes[members]].min(axis=0)))
            labels[none] = none
            np.minimum.at(labels, nodes[members], _around(labels[nodes[own]])[None, :])
            labels[none] = none
        labels = labels[labels]
    linked = np.flatnonzero(labels[:none] != np.arange(none))
    first, sites = labels[linked], table["site_id"].to_numpy()
    ends = [pa.array(x, t) for at in (linked, first) for x, t in ((sites[rows[at]], pa.int64()), (runs[at], pa.int32()))]
    return pa.table([pa.repeat(table["pollutant"][0], len(linked)), *ends], ["pollutant", "site_a", "run_a", "site_b", "run_b"])


def _links(days: DataFrame, near: DataFrame) -> DataFrame:
    """``a, b``, both ways: runs that hang together within a neighbourhood, each linked to one of them.

    Every two runs that touch are in some neighbourhood together, so all links together connect what
    touching connects, but there are not more of them the more densely sites lie.
    """
    point = F.struct(F.unix_date("day").alias("day"), F.unix_date("run").alias("run"))
    series = days.groupBy("pollutant", "site_id").agg(F.collect_list(point).alias("points"))
    sent = series.join(neighbourhoods(near), "site_id").select(
        "area", "pollutant", "site_id", "near_ids", F.col("points.day").alias("days"), F.col("points.run").alias("runs")
    )
    schema = "pollutant string, site_a bigint, run_a int, site_b bigint, run_b int"
    found = sent.groupBy("area", "pollutant").applyInArrow(_area_links, schema)
    a, b = (
        F.struct("pollutant", F.col(f"site_{end}").alias("site_id"), F.date_from_unix_date(f"run_{end}").alias("run"))
        for end in "ab"
    )
    return found.select(F.explode(F.array(F.struct(a.alias("a"), b.alias("b")), F.struct(b.alias("a"), a.alias("b")))).alias("link")).select("link.*")


def episode_days(exceedances: DataFrame, near: DataFrame) -> DataFrame:
    """``exceedances`` (``pollutant, site_id, day, mean_value``) with the ``episode`` each belongs to.

    Two of one pollutant touch if their days are equal or successive and their sites are the same or
    ``near`` (``site_id, neighbour_id``, both ways).  An episode is named by its first pollutant, site and
    day in order.  Successive days at one site are linked as one node, which keeps the graph small.
    """
    days = stored_table(exceedances.sparkSession, _day_runs(exceedances), "exceedance-days")
    node = F.struct("pollutant", "site_id", "run")
    episodes = _smallest_connected(_links(days, near).distinct())
    rows = days.withColumn("node", node).join(episodes, "node", "left")
    return rows.withColumn("episode", F.coalesce("episode", "node")).drop("node", "run")


def episodes(days: DataFrame) -> DataFrame:
    """One row per episode of ``episode_days``: its extent, and its highest daily mean."""
    # The highest mean; of equal ones the earliest day, then the smallest site.
    peak = F.min(F.struct((-F.col("mean_value")).alias("below"), "day", "site_id"))
    found = days.groupBy("pollutant", "episode").agg(
        F.min("day").alias("start_day"),
        F.max("day").alias("end_day"),
        F.count_distinct("site_id").alias("n_sites"),
        F.count(F.lit(1)).alias("n_site_days"),
        peak.alias("peak"),
    )
    return found.select(
        "pollutant", F.col("peak.day").alias("peak_day"), F.col("peak.site_id").alias("peak_site_id"),
        "start_day", "end_day", "n_sites", "n_site_days", (-F.col("peak.below")).alias("peak_value"),
    )
