"""Plan shape: pushed filters, pruned columns, broadcast lookups, no Python in hot paths."""

import os

from aeroframe.plans import dashboard, feed, sites


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_weekly_trend_pushes_filters_and_prunes_columns(spark, capsys):
    text = formatted(dashboard.weekly_trend(spark, data_dir()), capsys)
    assert "GreaterThanOrEqual(datetime,2024-01-01T00:00)" in text
    assert "LessThan(datetime,2025-01-01T00:00)" in text
    assert "In(site, [Birmingham,Varrowind Central Supersite])" in text
    assert "ReadSchema: struct<datetime:timestamp_ntz,site:string,pm25:double>" in text
    assert "BroadcastHashJoin" in text


def test_all_pollutant_scan_reads_only_needed_columns(spark, capsys):
    text = formatted(dashboard.weekly_all_pollutants(spark, data_dir()), capsys)
    assert "ReadSchema: struct<datetime:timestamp_ntz,pm25:double,pm10:double,no2:double>" in text


def test_no_python_in_dashboard_and_feed_jobs(spark):
    jobs = [
        dashboard.weekly_trend, dashboard.kpi_summary, dashboard.reading_status,
        dashboard.status_distribution, sites.site_comparison, sites.duplicate_readings,
        feed.feed_delivery_report, feed.readings_upsert_from_feed,
    ]
    for job in jobs:
        text = plan_text(job(spark, data_dir()))
        assert "Python" not in text, job.__name__


def test_duplicate_report_combines_copies_before_shuffling(spark):
    text = plan_text(sites.duplicate_readings(spark, data_dir()))
    # The partial aggregate over whole rows sits below the first exchange.
    first_exchange = text.rindex("Exchange hashpartitioning")
    assert "partial_count" in text[first_exchange:]


def test_kpi_summary_has_partial_aggregation(spark):
    text = plan_text(dashboard.kpi_summary(spark, data_dir()))
    assert "partial_sum" in text and "partial_count" in text
