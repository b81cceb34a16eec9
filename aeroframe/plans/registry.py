"""Every named job by name, for the command line and for callers that pick jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from aeroframe.plans import dashboard, feed, ingest, listed_sites, reports, rollups, sites

JOBS: dict[str, Callable[..., DataFrame]] = {
    "weekly_trend": dashboard.weekly_trend,
    "weekly_end_day_excluded": dashboard.weekly_end_day_excluded,
    "weekly_all_pollutants": dashboard.weekly_all_pollutants,
    "exceedance_weeks": dashboard.exceedance_weeks,
    "kpi_summary": dashboard.kpi_summary,
    "kpi_labels": dashboard.kpi_labels,
    "kpi_status": dashboard.kpi_status,
    "pollutant_context": dashboard.pollutant_context,
    "site_list": dashboard.site_list,
    "default_site": dashboard.default_site,
    "date_bounds": dashboard.date_bounds,
    "select_readings": dashboard.select_readings,
    "dashboard_first_view": dashboard.dashboard_first_view,
    "trend_series": dashboard.trend_series,
    "weekly_status": dashboard.weekly_status,
    "reading_status": dashboard.reading_status,
    "status_distribution": dashboard.status_distribution,
    "site_comparison": sites.site_comparison,
    "site_weekly_exceedances": sites.site_weekly_exceedances,
    "site_kpi_comparison": sites.site_kpi_comparison,
    "site_exceedance_ranking": sites.site_exceedance_ranking,
    "site_date_bounds": sites.site_date_bounds,
    "reading_quality_profile": sites.reading_quality_profile,
    "duplicate_readings": sites.duplicate_readings,
    "dedupe_readings": sites.dedupe_readings,
    "daily_rollup": rollups.daily_rollup,
    "weekly_from_rollup": rollups.weekly_from_rollup,
    "kpi_from_rollup": rollups.kpi_from_rollup,
    "sampled_weekly_trend": rollups.sampled_weekly_trend,
    "series_downsample": rollups.series_downsample,
    "period_percentiles": rollups.period_percentiles,
    "pollutant_dashboard": rollups.pollutant_dashboard,
    "monthly_trend": reports.monthly_trend,
    "site_latest_status": reports.site_latest_status,
    "data_capture": reports.data_capture,
    "daily_exceedance_days": reports.daily_exceedance_days,
    "rolling_24h_mean": reports.rolling_24h_mean,
    "typical_week": reports.typical_week,
    "site_yearly_change": reports.site_yearly_change,
    "site_status_runs": reports.site_status_runs,
    "next_day_forecast": reports.next_day_forecast,
    "annual_site_summary": listed_sites.annual_site_summary,
    "neighbour_comparison": listed_sites.neighbour_comparison,
    "instrument_faults": listed_sites.instrument_faults,
    "pollution_episodes": listed_sites.pollution_episodes,
    "unlisted_site_matches": listed_sites.unlisted_site_matches,
    "air_quality_map": listed_sites.air_quality_map,
    "merged_readings": listed_sites.merged_readings,
    "roadside_comparison_export": listed_sites.roadside_comparison_export,
    "clean_raw_csv": ingest.clean_raw_csv,
    "raw_reject_report": ingest.raw_reject_report,
    "ingest_file_audit": ingest.ingest_file_audit,
    "repeated_source_files": ingest.repeated_source_files,
    "site_name_variants": ingest.site_name_variants,
    "raw_weekly_trend": ingest.raw_weekly_trend,
    "csv_to_parquet": ingest.csv_to_parquet,
    "export_selection": ingest.export_selection,
    "feed_dedupe": feed.feed_dedupe,
    "feed_late_rows": feed.feed_late_rows,
    "feed_delivery_report": feed.feed_delivery_report,
    "readings_upsert_from_feed": feed.readings_upsert_from_feed,
    "live_weekly_trend": feed.live_weekly_trend,
    "feed_backlog_report": feed.feed_backlog_report,
    "reading_history": feed.reading_history,
}

# Jobs whose first argument after the session is an input path other than a dataset folder.
PATH_JOBS: dict[str, Callable[..., DataFrame]] = {
    "import_sqlite": ingest.import_sqlite,
    "load_mixed": ingest.load_mixed,
    "stream_clean": ingest.stream_clean,
}
