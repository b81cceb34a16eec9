"""Lasting changes of level in daily series, such as faulty or recalibrated instruments leave."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])


def best_cuts(levels: np.ndarray, penalty: float, shortest: int) -> list[int]:
    """Where to cut a series into stretches of at least ``shortest`` values.

    The cuts minimise the squared differences from the mean of each stretch, plus ``penalty`` per
    stretch.  The best cuts of each beginning of the series follow from those of shorter ones.
    """
    n = len(levels)
    if n < 2 * shortest:
        return []
    centred = levels - levels.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    cost, previous = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0.0
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + spread + penalty
        previous[end] = np.argmin(total)
        cost[end] = total[previous[end]]
    cuts, at = [], previous[n]
    while at:
        cuts.append(int(at))
        at = previous[at]
    return cuts[::-1]


def level_changes(compared: DataFrame, penalty: float = 10.0, shortest: int = 28) -> DataFrame:
    """Days from which a site reads at another level beside its neighbours, and by what factor.

    ``compared`` has ``site_id, pollutant, day, site_mean, neighbour_median``; the series is the logarithm
    of their ratio.  A series has one value a day, so it fits in a task however many readings it is from.
    """
    level = F.ln(F.col("site_mean") / F.col("neighbour_median")).alias("level")
    series = compared.where("site_mean > 0 and neighbour_median > 0").select("site_id", "pollutant", "day", level)

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        levels = table["level"].to_numpy()
        cuts = best_cuts(levels, penalty, shortest)
        means = [part.mean() for part in np.split(levels, cuts)]
        changed = table.select(["site_id", "pollutant", "day"]).take(pa.array(cuts, pa.int64()))
        factors = pa.array(np.exp(np.diff(means)), pa.float64())
        return changed.rename_columns(["site_id", "pollutant", "change_day"]).append_column("change_factor", factors)

    return series.groupBy("site_id", "pollutant").applyInArrow(
        find, "site_id bigint, pollutant string, change_day date, change_factor double"
    )
