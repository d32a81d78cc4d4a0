"""Tests that every job with an exact result matches the schema and rows of its reference SQL."""

import pytest

from fleetlake.jobs import JOBS
from tests.compare import assert_matches_sql
from tests.statements import STATEMENTS

pytestmark = [
    pytest.mark.usefixtures("side_by_side"),
    pytest.mark.parametrize("job", STATEMENTS),
]


def test_matches_reference_sql_on_sample_tables(unusual_spark, small_dir, job):
    assert_matches_sql(JOBS[job](unusual_spark, small_dir), STATEMENTS[job], small_dir)


def test_matches_reference_sql_on_edge_case_tables(spark, odd_dir, job):
    assert assert_matches_sql(JOBS[job](spark, odd_dir), STATEMENTS[job], odd_dir)


def test_matches_reference_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(JOBS[job](spark, empty_dir), STATEMENTS[job], empty_dir)
