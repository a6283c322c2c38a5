"""Every named query returns exactly the rows its reference SQL states."""

import pytest

from marketpulse.plans.compare import diff, normalise
from tests.reference_pairs import BATCH_PAIRS, JOB_PAIRS, duckdb_rows

SAMPLES = ("odd", "sf0.001")


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(BATCH_PAIRS))
def test_batch_query_matches_reference(spark, data_root, sample, name):
    fn, sql = BATCH_PAIRS[name]
    base = f"{data_root}/{sample}"
    got = normalise(fn(spark, base).collect())
    want = normalise(duckdb_rows(base, sql))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(JOB_PAIRS))
def test_job_matches_reference(spark, data_root, name):
    fn, sql = JOB_PAIRS[name]
    base = f"{data_root}/odd"
    got = normalise(fn(spark, base).collect())
    want = normalise(duckdb_rows(base, sql))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["first_launch", "coupon_alerts", "sale_detail_backfill",
                                  "sensor_max_record_last", "running_word_count", "realtime_total"])
def test_larger_sample_matches_reference(spark, data_root, name):
    fn, sql = BATCH_PAIRS[name]
    base = f"{data_root}/sf0.01"
    got = normalise(fn(spark, base).collect())
    want = normalise(duckdb_rows(base, sql))
    assert got == want, diff(got, want)
