"""Tests for column expressions on individual values. The malformed strings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import Column

from beatbook.functions import epoch, measures
from tests.builders import create_df, to_epoch_millis
from tests.compare import collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, set_conf):
    """Assert an expression's result for each input value in column ``v``, with ANSI mode enabled and disabled."""
    set_conf("spark.sql.ansi.enabled", request.param)

    def assert_results(
        expression: Column, expected: dict, input_type: str = "string"
    ) -> None:
        input_df = create_df(spark, [(value,) for value in expected], f"v {input_type}")
        assert (
            dict(
                zip(
                    expected,
                    (
                        result
                        for (result,) in collect_tuples(input_df.select(expression))
                    ),
                    strict=True,
                )
            )
            == expected
        )

    return assert_results


def test_milliseconds_truncate_toward_zero(check):
    expected = {
        1652553000999: datetime(2022, 5, 14, 18, 30),
        -1500: datetime(1969, 12, 31, 23, 59, 59),
    }
    check(
        epoch.millis_to_timestamp_seconds("v"),
        expected | {2**63 - 1: None, -(2**63): None, None: None},
        "bigint",
    )
    check(
        epoch.millis_to_date("v"),
        {0: date(1970, 1, 1), -1: date(1969, 12, 31), 2**63 - 1: None},
        "bigint",
    )


def test_timestamps_round_trip_across_dst_transitions(check):
    local_times = (
        "2022-03-13 02:30:00.999",
        "2022-11-06 01:30:00",
        "2022-11-06 08:30:00",
        "2022-11-06 09:30:00",
    )
    timestamps_by_millis = {
        to_epoch_millis(local_time): datetime.fromisoformat(local_time)
        for local_time in local_times
    }
    check(epoch.millis_to_timestamp("v"), timestamps_by_millis, "bigint")
    check(
        epoch.timestamp_to_millis("v"),
        {local_time: millis for millis, local_time in timestamps_by_millis.items()},
        "timestamp_ntz",
    )


def test_time_of_day_converts_to_and_from_millis(check):
    check(
        epoch.format_time_of_day("v"),
        {33_300_000: "09:15", 86_399_999: "23:59", 0: "00:00", -1: None},
        "bigint",
    )
    check(
        epoch.time_to_millis("v"),
        {"09:15:00": 33_300_000, "09:15": None, "24:00:00": None},
    )


def test_percentages_round_half_up_from_exact_ratio(spark):
    counts_df = create_df(
        spark,
        [(201, 20_000), (1, 3), (1, 800), (0, 5), (10**17, 8 * 10**17)],
        "part bigint, whole bigint",
    )
    assert collect_tuples(counts_df.select(measures.percent("part", "whole"))) == [
        (1.01,),
        (33.33,),
        (0.13,),
        (0.0,),
        (12.5,),
    ]


def test_null_resolution_is_unresolved(check):
    check(
        measures.is_resolved("v"),
        {None: False, "Open or Active": False, "open or active": True},
    )


def test_class_name_defaults_to_unknown(spark):
    df = create_df(
        spark,
        [(["a", None], index) for index in (0, 1, 2, -1, None)],
        "names array<string>, i int",
    )
    assert collect_tuples(df.select(measures.class_name("names", "i"))) == [
        ("a",),
        *[("Unknown",)] * 4,
    ]
