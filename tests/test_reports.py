"""Tests for the analysis and publishing stages and the query plans of the standard reports."""

import csv
import re
from pathlib import Path

import pytest
from beatbook.plans.insights import queries, reports
from beatbook.plans.warehouse import clean


@pytest.mark.parametrize(
    ("query", "own_columns"),
    [
        (queries.top_categories_share, set()),
        (queries.resolution_rate, {"resolution"}),
        (queries.incidents_by_hour, {"incident_datetime"}),
        (queries.monthly_trend, {"incident_datetime", "incident_year"}),
        (queries.summary_stats, {"police_district"}),
    ],
)
def test_report_plan_prunes_columns_and_avoids_joins_udfs_and_windows(
    spark, small_data, capsys, query, own_columns
):
    query(spark, small_data).explain("formatted")
    plan = capsys.readouterr().out
    scanned_columns = set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )
    assert scanned_columns == {
        "incident_category",
        "latitude",
        "longitude",
        *own_columns,
    }
    assert "IsNotNull(latitude)" in plan
    assert not re.search("Join|Python|Window", plan)
