"""The job registry and the command line."""

import os

import pytest

from aeroframe.__main__ import main
from aeroframe.plans import reference_sql_names
from aeroframe.plans.registry import JOBS


def test_command_line_writes_a_result(spark, scratch, capsys):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(scratch, "sites")
    assert main(["site_list", data_dir, "--output", out, "--format", "csv"]) == 0
    assert any(name.endswith(".csv") for name in os.listdir(out))
    assert main(["--list"]) == 0
    assert "weekly_trend" in capsys.readouterr().out


def test_session_survives_the_command_line(spark):
    assert spark.range(3).count() == 3


def test_command_line_passes_a_selection(spark, scratch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    chosen = ["--set", 'sites=["Varrowind Central Supersite"]', "--set", "start=2024-03-04", "--set", "end=2024-03-17"]
    assert main(["site_comparison", data_dir, "--output", f"{scratch}/out", *chosen]) == 0
    rows = spark.read.parquet(f"{scratch}/out").select("site", "week").distinct().collect()
    assert {r.site for r in rows} == {"Varrowind Central Supersite"}
    assert {str(r.week) for r in rows} <= {"2024-03-04", "2024-03-11"}
    with pytest.raises(SystemExit):
        main(["site_list", data_dir, "--set", "nothing=1"])
