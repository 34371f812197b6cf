"""Compare each plan that has an exact result with an independent reference SQL query."""

import pytest

from milepost.plans import find_plans, sql
from tests.comparison import collect_sorted_rows, select

PLANS = find_plans()


@pytest.mark.parametrize("name", PLANS)
def test_plan_returns_no_rows_for_empty_tables(spark, empty_tables, name):
    assert PLANS[name](spark, empty_tables).collect() == []


@pytest.mark.parametrize("tables", ["sample_tables", "awkward"])
def test_alerts_match_reference_sql_except_for_random_partition_keys(
    spark, request, tables
):
    tables_dir = request.getfixturevalue(tables)
    expected = select(
        """SELECT json_merge_patch('{}', to_json(struct_pack(
                      iottimestamp, licensePlate := licenseplate, longitude, latitude, city, state,
                      speed, first_name, last_name, myphone)))::VARCHAR
           FROM violations JOIN first_drivers USING (licenseplate)""",
        tables_dir,
    )
    alerts_df = PLANS["speeding_alert_stream"](spark, tables_dir)
    assert collect_sorted_rows(alerts_df.select("alert")) == expected
    assert alerts_df.select("partition_key").distinct().count() == len(expected)
