"""Tests that approximate results stay within their error bounds of the exact values."""

import bisect

import pytest

from fleetlake.sketches import spec_sql
from fleetlake.sketches.estimates import (
    QUANTILES,
    approx_fipe_quantiles,
    approx_fleet_reach,
    approx_hot_keys,
    reach_totals,
)
from fleetlake.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows, sql_rows

pytestmark = [
    pytest.mark.usefixtures("side_by_side"),
    pytest.mark.parametrize("tables", ["large", "odd", "empty"]),
]


@pytest.fixture(scope="module")
def folders(large_dir, odd_dir, empty_dir) -> dict[str, str]:
    return {"large": large_dir, "odd": odd_dir, "empty": empty_dir}


def test_distinct_counts_are_within_five_percent(spark, folders, tables, tmp_path):
    exact = {
        row[:3]: row[3:] for row in sql_rows(spec_sql.EXACT_REACH, folders[tables])
    }
    reach_df = approx_fleet_reach(spark, folders[tables], str(tmp_path))
    for result in (
        reach_df,
        reach_totals(read_table(spark, str(tmp_path), "fleet_reach_sketches")),
    ):
        estimates = {row[:3]: row[3:] for row in collect_rows(result)}
        assert estimates.keys() == exact.keys()
        for group, (row_count, *distinct_counts) in exact.items():
            assert estimates[group][0] == row_count
            for estimate, count in zip(estimates[group][1:], distinct_counts):
                assert estimate == pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folders, tables):
    amounts = {
        (uf, line): values
        for uf, line, values in sql_rows(spec_sql.SORTED_BOOK_VALUES, folders[tables])
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(approx_fipe_quantiles(spark, folders[tables]))
    }
    assert estimates.keys() == amounts.keys()
    for group, (size, *quantiles) in estimates.items():
        values, tolerance = amounts[group], 0.005 * size + 1
        assert size == len(values) and quantiles == sorted(quantiles)
        for quantile, probability in zip(quantiles, QUANTILES.values()):
            min_rank = bisect.bisect_left(values, quantile) + 1
            max_rank = bisect.bisect_right(values, quantile)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )


def test_finds_all_hot_keys_at_one_percent_threshold(spark, folders, tables):
    key_counts = sql_rows(spec_sql.KEY_COUNTS, folders[tables])
    hot_keys = [
        (*key, key_rows, table_rows)
        for *key, key_rows, table_rows in key_counts
        if key_rows * 100 >= table_rows
    ]
    assert_same_rows(collect_rows(approx_hot_keys(spark, folders[tables])), hot_keys)
