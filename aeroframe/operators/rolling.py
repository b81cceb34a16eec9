"""Rolling means over hourly series."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])


def rolling_means(hourly: DataFrame, index: Column, hours: int = 24) -> DataFrame:
    """Per row of ``hourly``: number and mean of the readings in the ``hours`` hours up to it.

    ``hourly`` has one row per ``site, pollutant, hour`` with ``total_value`` and ``n_readings``; ``index``
    numbers the hours.  A whole series is added up at once, ``hours`` times shifted by one row,
    which is much quicker than a window that starts again at every row.
    """

    def add_up(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        at, values, counts = (table[c].to_numpy() for c in ("index", "total_value", "n_readings"))
        totals, n = np.zeros(len(at)), np.zeros(len(at), np.int64)
        for back in range(min(hours, len(at)) - 1, -1, -1):  # from the earliest hour to the row itself
            now, then = slice(back, None), slice(None, len(at) - back)
            inside = at[now] - at[then] < hours
            np.add(totals[now], values[then], out=totals[now], where=inside)
            np.add(n[now], counts[then], out=n[now], where=inside)
        with np.errstate(invalid="ignore"):
            means = totals / n
        rows = table.select(["site", "pollutant", "hour"])
        return rows.append_column("n_readings_window", pa.array(n)).append_column("mean_window", pa.array(means))

    series = hourly.select("site", "pollutant", "hour", "total_value", "n_readings", index.alias("index"))
    schema = "site string, pollutant string, hour timestamp_ntz, n_readings_window bigint, mean_window double"
    return series.groupBy("site", "pollutant").applyInArrow(add_up, schema)
