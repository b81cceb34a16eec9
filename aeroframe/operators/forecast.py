"""Day-ahead forecasts of daily means, by a linear model per pollutant.

The model works on logarithms, so it learns factors rather than amounts: one set of weights suits
quiet and busy sites, and its forecast is near the median, which keeps the absolute error small.
It weighs the day before, the week and the four weeks up to it, and the day of the week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.functions.columns import EPOCH_DATE, to_date_value
from aeroframe.schema import POLLUTANTS

#: Pollutants with fewer days to learn from are forecast to stay as they are.
LEAST_TRAINING_DAYS = 100
MODEL_SCHEMA = "pollutant string, intercept double, weights array<double>"
_WEEKDAYS = range(1, 7)


def days_ahead(means: DataFrame) -> DataFrame:
    """For every daily mean, a row for the day after it, with ``features`` of the days before.

    ``means`` holds ``site, pollutant, day, mean_value``.  ``actual_mean`` is the day's own mean,
    NULL if it has none.
    """
    series = Window.partitionBy("site", "pollutant").orderBy("_at")
    following = F.lead(F.struct("_at", "mean_value")).over(series)
    level = F.log1p("mean_value")
    next_day = F.date_add("day", 1)
    return means.withColumn("_at", F.datediff("day", F.lit(EPOCH_DATE))).select(
        "site",
        "pollutant",
        next_day.alias("day"),
        F.col("mean_value").alias("previous_mean"),
        F.when(following["_at"] == F.col("_at") + 1, following["mean_value"]).alias("actual_mean"),
        F.array(
            level,
            *[F.avg(level).over(series.rangeBetween(1 - days, 0)) for days in (7, 28)],
            *[(F.weekday(next_day) == d).cast("double") for d in _WEEKDAYS],
        ).alias("features"),
    )


def train_forecast(days: DataFrame) -> DataFrame:
    """The weights of each pollutant (``MODEL_SCHEMA``), learned from ``days`` that have an actual mean."""
    n_features = 3 + len(_WEEKDAYS)
    columns = [F.col("features")[i].alias(f"f{i}") for i in range(n_features)]
    known = days.where(F.col("actual_mean").isNotNull()).select("pollutant", F.log1p("actual_mean").alias("label"), *columns)
    known = VectorAssembler(inputCols=[f"f{i}" for i in range(n_features)], outputCol="features").transform(known)
    counts = {r["pollutant"]: r["count"] for r in known.groupBy("pollutant").count().collect()}
    models = []
    for pollutant in POLLUTANTS:
        if counts.get(pollutant, 0) >= LEAST_TRAINING_DAYS:
            fitted = LinearRegression(solver="normal", regParam=1e-6).fit(known.where(F.col("pollutant") == pollutant))
            models.append((pollutant, float(fitted.intercept), [float(w) for w in fitted.coefficients]))
    return days.sparkSession.createDataFrame(models, MODEL_SCHEMA)


def forecast(days: DataFrame, model: DataFrame, first_day: str | dt.date) -> DataFrame:
    """The forecast for each of ``days`` from ``first_day`` on; never below 0."""
    parts = F.zip_with("features", "weights", lambda x, w: x * w)
    predicted = F.expm1(F.col("intercept") + F.aggregate(parts, F.lit(0.0), lambda a, b: a + b))
    return days.where(F.col("day") >= F.lit(to_date_value(first_day))).join(model, "pollutant", "left").select(
        "site", "pollutant", "day", "previous_mean", "actual_mean",
        F.coalesce(F.greatest(predicted, F.lit(0.0)), F.col("previous_mean")).alias("forecast"),
    )
