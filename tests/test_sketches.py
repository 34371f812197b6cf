"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import math

import pytest

from milepost.plans import reports
from tests import builders
from tests.comparison import collect_sorted_rows, select


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write tables for one synthetic device whose plate and lag cardinality far exceeds sketch capacity."""

    def make_plate(n):
        return "FIVE" if n % 20 == 0 else "UNDER-FOUR" if n % 26 == 1 else f"P{n}"

    messages = [builders.message(n, licensePlate=make_plate(n)) for n in range(60_000)]
    return builders.write_tables(
        tmp_path_factory.mktemp("crowded"), reading_messages=messages
    )


@pytest.fixture(params=["sample_tables", "awkward", "crowded"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_plate_estimates_are_within_five_percent(spark, tables):
    exact_rows = select(
        """SELECT CASE grouping(state, day) WHEN 0 THEN 'day' WHEN 1 THEN 'state' ELSE 'all' END,
                  state, day, count(*), count(DISTINCT licenseplate)
           FROM (SELECT *, clocked_at::DATE AS day FROM readings)
           WHERE day IS NOT NULL AND licenseplate IS NOT NULL GROUP BY ROLLUP (state, day)""",
        tables,
    )
    approx_rows = collect_sorted_rows(reports.approx_distinct_plates(spark, tables))
    for (*group, estimate), (*expected_group, exact_count) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert group == expected_group
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, tables):
    exact_rows = select(
        """SELECT client_id, list_sort(list((epoch_us(arrived_at) - epoch_us(clocked_at)) / 1e6))
           FROM readings WHERE clocked_at IS NOT NULL GROUP BY ROLLUP (client_id)""",
        tables,
    )
    approx_rows = collect_sorted_rows(reports.approx_arrival_lag(spark, tables))
    for (device, count, *quantiles, max_lag), (expected_device, lags) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert (device, count, max_lag) == (expected_device, len(lags), lags[-1])
        for estimate, permille in zip(quantiles, (500, 950, 990)):
            low, high = (
                math.ceil((permille + tolerance) * count / 1000) - 1
                for tolerance in (-5, 5)
            )
            assert lags[low] <= estimate <= lags[high]


def test_all_frequent_violators_are_reported_with_counts_within_tolerance(
    spark, tables
):
    exact_rows = select(
        """SELECT client_id, licenseplate, count(*),
                  (sum(count(*)) OVER (PARTITION BY client_id))::BIGINT
           FROM violations WHERE licenseplate IS NOT NULL GROUP BY client_id, licenseplate""",
        tables,
    )
    estimates_by_key = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(reports.approx_frequent_violators(spark, tables))
    }
    assert estimates_by_key
    for device, plate, count, total in exact_rows:
        if estimate := estimates_by_key.pop((device, plate), None):
            assert count * 25 >= total
            assert estimate == (pytest.approx(count, abs=total / 100), total)
        else:
            assert count * 20 < total
    assert not estimates_by_key


def test_registry_filter_has_no_false_negatives(spark, tables):
    exact_rows = select(
        """SELECT licenseplate, count(*), licenseplate IN (SELECT licenseplate FROM first_drivers)
           FROM readings WHERE licenseplate IS NOT NULL GROUP BY licenseplate""",
        tables,
    )
    approx_rows = collect_sorted_rows(reports.approx_registry_filter(spark, tables))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    membership_pairs = [
        (exact[2], approx[2]) for exact, approx in zip(exact_rows, approx_rows)
    ]
    assert (True, False) not in membership_pairs
    assert (
        membership_pairs.count((False, True))
        <= 0.02 * membership_pairs.count((False, False)) + 5
    )
