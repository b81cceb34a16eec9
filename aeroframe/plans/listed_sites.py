"""Jobs over sites known by id, whose names vary: compliance, neighbours, merged sources, exports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from aeroframe.operators import area_map, changes, episodes, listed_sites, name_matches, neighbours, selection, weekly
from aeroframe.operators.cleaning import clean_raw
from aeroframe.plans import common
from aeroframe.schema import READING_COLUMNS
from aeroframe.sources import csv_files
from aeroframe.sources.storage import job_dir, read_table, write_table


def annual_site_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly compliance per site and pollutant against the 24-hour and annual limits.

    Site names left out because they are not listed are written to
    ``unlisted_sites`` in the job folder, with their number of rows.
    """
    readings, names = common.readings(spark, data_dir), common.site_names(spark, data_dir)
    folder = job_dir(spark, "annual_site_summary", out_dir)
    write_table(listed_sites.unlisted_sites(readings.select("site"), names), f"{folder}/unlisted_sites")

    long = listed_sites.with_site_id(selection.to_long(readings), names)
    day = F.to_date("datetime").alias("day")
    hours = weekly.partial_stats(long, ["site_id", "pollutant", day, F.hour("datetime").alias("hour")])
    days = hours.groupBy("site_id", "pollutant", "day").agg(
        F.sum("total_value").alias("total"), F.sum("n_readings").alias("n"), F.count("*").alias("n_hours")
    )
    limits = common.period_guidelines(spark, data_dir)
    year = F.year("day").alias("year")
    years = (
        days.join(limits, "pollutant", "left")
        .groupBy("site_id", "pollutant", year, "guideline_24h", "guideline_annual")
        .agg(
            (F.sum("total") / F.sum("n")).alias("annual_mean"),
            F.sum("n_hours").alias("n_hours"),
            F.count_if(F.col("total") / F.col("n") > F.col("guideline_24h")).alias("n_over"),
        )
    )
    hours_in_year = 24 * F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    sites = common.sites(spark, data_dir).select("site_id", "display_name")
    return years.join(sites, "site_id", "left").select(
        "site_id", "display_name", "pollutant", "year", "annual_mean",
        (F.col("n_hours") / hours_in_year).alias("data_capture"),
        F.when(F.col("guideline_24h").isNotNull(), F.col("n_over")).alias("exceedance_days"),
        "guideline_annual",
        (F.col("annual_mean") > F.col("guideline_annual")).alias("exceeds_annual"),
    )


def _daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """``site_id, pollutant, day, mean_value`` of listed sites."""
    long = listed_sites.with_site_id(
        selection.to_long(common.readings(spark, data_dir)), common.site_names(spark, data_dir)
    )
    days = weekly.partial_stats(long, ["site_id", "pollutant", F.to_date("datetime").alias("day")])
    return weekly.with_mean(days).select("site_id", "pollutant", "day", "mean_value")


def neighbour_comparison(spark: SparkSession, data_dir: str, km: float = 10.0) -> DataFrame:
    """Each site's daily means beside the median of the sites within ``km``."""
    near = listed_sites.site_pairs_within(common.sites(spark, data_dir), km)
    medians = neighbours.neighbour_medians(_daily_means(spark, data_dir), near)
    return medians.withColumn("difference", F.col("site_mean") - F.col("neighbour_median"))


def instrument_faults(spark: SparkSession, data_dir: str, km: float = 10.0) -> DataFrame:
    """Days from which a site reads at another level than before, compared with the sites within ``km``."""
    return changes.level_changes(neighbour_comparison(spark, data_dir, km))


def pollution_episodes(
    spark: SparkSession, data_dir: str, km: float = 10.0, out_dir: str | None = None
) -> DataFrame:
    """Days above the 24-hour limit that hang together at sites within ``km``, as one row per episode.

    Which site days belong to which episode is written to ``episode_days`` in the job folder.
    """
    means = _daily_means(spark, data_dir).join(common.period_guidelines(spark, data_dir), "pollutant")
    above = means.where(F.col("mean_value") > F.col("guideline_24h")).select("pollutant", "site_id", "day", "mean_value")
    near = listed_sites.site_pairs_within(common.sites(spark, data_dir), km)
    path, days = f"{job_dir(spark, 'pollution_episodes', out_dir)}/episode_days", episodes.episode_days(above, near)
    write_table(days, path)
    return episodes.episodes(read_table(spark, path, days.schema))


def unlisted_site_matches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three most similar known sites of every site name that readings use but the lookup lacks.

    Names that resemble no site are written to ``unmatched_names`` in the job folder.
    """
    listed, folder = common.site_names(spark, data_dir), job_dir(spark, "unlisted_site_matches", out_dir)
    sources = [common.readings(spark, data_dir), common.feed(spark, data_dir), clean_raw(common.raw_measurements(spark, data_dir))]
    # Each source is reduced to its distinct names before they are put together.
    used = reduce(DataFrame.union, (s.select(F.col("site").alias("name")).distinct() for s in sources))
    names = used.where("name is not null").distinct().join(listed, "name", "left_anti")
    write_table(names, f"{folder}/unlisted_names")
    names = read_table(spark, f"{folder}/unlisted_names", names.schema)
    shown = common.sites(spark, data_dir).select("site_id", F.col("display_name").alias("spelling"))
    found = name_matches.similar_sites(names, listed.select("site_id", F.col("name").alias("spelling")).union(shown))
    write_table(found, f"{folder}/matches")
    found = read_table(spark, f"{folder}/matches", found.schema)
    write_table(names.join(found, "name", "left_anti"), f"{folder}/unmatched_names")
    return found


def air_quality_map(spark: SparkSession, data_dir: str, km: float = 20.0) -> DataFrame:
    """Weekly means on a grid of 0.05 degrees, estimated from the sites within ``km`` of each cell's centre."""
    long = listed_sites.with_site_id(
        selection.to_long(common.readings(spark, data_dir)), common.site_names(spark, data_dir)
    )
    means = weekly.with_mean(weekly.weekly_partials(long, by=["site_id"]))
    return area_map.estimate_cells(
        means.select("site_id", "pollutant", "week", "mean_value"), area_map.cells_around(common.sites(spark, data_dir), km)
    )


def merged_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw exports, stored readings and the feed as one stored table by site id and time.

    Each measure comes from the feed if it has a value, else from the stored
    readings, else from the raw exports.  Readings without a time or a listed
    site are written to ``set_aside`` in the job folder.
    """
    feed = common.feed(spark, data_dir)
    first = feed.groupBy("message_id").agg(F.min("received_at").alias("received_at"))
    sources = [
        clean_raw(common.raw_measurements(spark, data_dir)),
        common.readings(spark, data_dir),
        feed.join(first, ["message_id", "received_at"], "left_semi").select(*READING_COLUMNS, "received_at"),
    ]
    rows = sources[0].withColumn("preference", F.lit(0))
    for preference, source in enumerate(sources[1:], start=1):
        source = source.withColumn("preference", F.lit(preference))
        rows = rows.unionByName(source, allowMissingColumns=True)

    names = common.site_names(spark, data_dir)
    listed = names.select(F.col("name").alias("site"))
    folder = job_dir(spark, "merged_readings", out_dir)
    nowhere = rows.join(listed, "site", "left_anti").select(*READING_COLUMNS)
    timeless = rows.where("datetime IS NULL").join(listed, "site", "left_semi").select(*READING_COLUMNS)
    write_table(nowhere.unionByName(timeless), f"{folder}/set_aside")
    merged = listed_sites.merge_sources(
        listed_sites.with_site_id(rows.where("datetime IS NOT NULL"), names)
    )
    write_table(merged, f"{folder}/readings")
    return read_table(spark, f"{folder}/readings", merged.schema)


def roadside_comparison_export(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str] = ("no2", "pm10"),
    site_type: str = "Roadside",
    background_type: str = "Urban Background",
    start: str = "2024-04-01",
    end: str = "2025-03-30",
    site_ids: Iterable[int] = (),
    out_dir: str | None = None,
) -> DataFrame:
    """Chosen sites against the pooled background, week by week, exported as CSV and read back.

    ``site_ids`` chooses sites by id instead of by ``site_type``.
    """
    chosen_ids = list(site_ids)
    chosen = F.col("site_id").isin(chosen_ids) if chosen_ids else F.col("site_type") == site_type
    long = listed_sites.with_site_id(
        selection.select_readings(common.readings(spark, data_dir), pollutants, (), start, end),
        common.site_names(spark, data_dir),
    )
    sites = common.sites(spark, data_dir).select("site_id", "display_name", "site_type")
    weeks = weekly.weekly_partials(long, by=["site_id"]).join(sites, "site_id")
    background = weekly.with_mean(
        weekly.merge_partials(weeks.where(F.col("site_type") == background_type), ["pollutant", "week"])
    ).select("pollutant", "week", F.col("mean_value").alias("background_mean"))
    compared = weekly.with_mean(weeks.where(chosen)).join(background, ["pollutant", "week"], "left").select(
        "site_id", "display_name", "pollutant", "week", "mean_value", "n_readings", "background_mean",
        (F.col("mean_value") - F.col("background_mean")).alias("increment"),
    )
    path = f"{job_dir(spark, 'roadside_comparison_export', out_dir)}/export"
    csv_files.export_csv(compared, path)
    return csv_files.read_export_csv(spark, path, compared.schema)
