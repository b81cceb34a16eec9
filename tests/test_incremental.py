"""Incremental file ingest and the raw-file stream: whole files once, across repeats and restarts."""

import os
import shutil

from pyspark.sql import functions as F

from aeroframe.operators import cleaning
from aeroframe.plans import common, ingest
from aeroframe.sources import incremental
from tests.fixtures import RAW_CSV_TEXT
from tests.support import assert_same_rows, spark_rows


def test_batches_with_repeats_equal_one_clean(spark, scratch):
    raw = common.raw_measurements(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    thirds = [files[i::3] for i in range(3)]
    batches = [raw.where(F.col("source_file").isin(t)) for t in thirds]
    got = ingest.ingest_in_batches(spark, [batches[0], batches[1], batches[0], batches[2], batches[1]], scratch)
    assert_same_rows(*spark_rows(got), *spark_rows(cleaning.clean_raw(raw)))
    ledger = incremental.ingested_files(spark, scratch)
    assert ledger.count() == len(files) == ledger.select("source_file").distinct().count()


def test_rerun_after_interrupted_batch_adds_no_duplicates(spark, scratch):
    raw = common.raw_measurements(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    incremental.ingest_batch(spark, raw, scratch)
    # Simulate a stop after the data was written but before the ledger was: remove the ledger entry.
    ledger_loads = os.listdir(os.path.join(scratch, "ledger"))
    for name in ledger_loads:
        if name.startswith("load_id="):
            shutil.rmtree(os.path.join(scratch, "ledger", name))
    assert incremental.ingest_batch(spark, raw, scratch) > 0
    got = incremental.ingested_readings(spark, scratch)
    assert_same_rows(*spark_rows(got), *spark_rows(cleaning.clean_raw(raw)))


def test_stopped_load_does_not_count_when_other_files_come_along(spark, scratch):
    raw = common.raw_measurements(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    first = raw.select("source_file").distinct().orderBy("source_file").first()[0]
    incremental.ingest_batch(spark, raw.where(F.col("source_file") == first), scratch)
    # Simulate a stop before the ledger was written.
    os.rename(os.path.join(scratch, "ledger"), os.path.join(scratch, "unwritten"))
    incremental.ingest_batch(spark, raw, scratch)
    assert_same_rows(*spark_rows(incremental.ingested_readings(spark, scratch)), *spark_rows(cleaning.clean_raw(raw)))
    rejects = incremental.ingest_rejects(spark, scratch)
    assert_same_rows(*spark_rows(rejects), *spark_rows(cleaning.rejected_rows(raw)))


def test_csv_landing_stream_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    lines = RAW_CSV_TEXT.splitlines(keepends=True)
    header, body = lines[0], lines[1:]
    for i, line in enumerate(body[:2]):
        with open(os.path.join(landing, f"export_{i}.csv"), "w", encoding="utf-8") as f:
            f.write(header + line)
    folder = os.path.join(scratch, "job")
    first = ingest.stream_clean(spark, landing, folder, fmt="csv", max_files_per_trigger=1)
    assert first.count() == 2
    for i, line in enumerate(body[2:], start=2):
        with open(os.path.join(landing, f"export_{i}.csv"), "w", encoding="utf-8") as f:
            f.write(header + line)
    again = ingest.stream_clean(spark, landing, folder, fmt="csv", max_files_per_trigger=1)
    assert again.count() == 2
    rejected = ingest.read_rejected(spark, folder).select("reason").collect()
    assert sorted(r.reason for r in rejected) == ["bad_date", "missing_site"]
