"""Instrument faults are found without joining the days of every pair of sites."""

from aeroframe.plans import listed_sites


def test_no_join_by_day(spark, sf0001):
    plan = listed_sites.instrument_faults(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not [line for line in joins if "day#" in line]
