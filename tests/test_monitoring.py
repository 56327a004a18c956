"""Tests for the data quality, model and demand monitoring queries. The hand-written incidents are synthetic."""

from datetime import datetime

import pytest

from beatbook.plans.demand import volume
from beatbook.plans.quality.queries import calendar_mismatches, correction_summary
from beatbook.plans.training.queries import monthly_model_scores
from beatbook.plans.warehouse.clean import read_clean
from tests.builders import incident, to_epoch_millis, update, write_data_dir
from tests.compare import assert_same_rows, collect_dicts, collect_tuples


def test_misspelled_weekday_is_not_counted_as_mismatch(spark, tmp_path):
    spellings = ["Tuesday", "TUESDAY", "Tue", "tuesday ", "Monday", "WED", "someday"]
    rows = [
        incident(row_id, incident_day_of_week=spelling)
        for row_id, spelling in enumerate(spellings)
    ]
    rows += [
        incident(
            7,
            incident_year=2020,
            incident_date=to_epoch_millis("2021-03-10"),
            incident_time=None,
        )
    ]
    rows += [incident(8, incident_datetime=None, incident_day_of_week="Friday")]
    assert collect_tuples(
        calendar_mismatches(spark, write_data_dir(tmp_path, incidents_raw=rows))
    ) == [
        ("incident_year", 8, 1, 7, 0),
        ("incident_day_of_week", 7, 2, 4, 5),
        ("incident_date", 8, 1, 7, 0),
        ("incident_time", 7, 0, None, 0),
    ]


def test_correction_summary_counts_only_latest_export_per_existing_row(spark, tmp_path):
    exports = [
        update(1, 1, cnn=5),
        update(2, 1, cad_number=9, latitude=None),
        update(3, 2, resolution="Arrest"),
    ]
    exports = [*exports, update(4, 3)] * 2
    data_dir = write_data_dir(
        tmp_path, incidents_raw=map(incident, (1, 2)), incident_updates=exports
    )
    expected = [
        ("cad_number", "filled", 1),
        ("latitude", "cleared", 1),
        ("resolution", "changed", 1),
    ]
    assert sorted(collect_tuples(correction_summary(spark, data_dir))) == expected


def test_model_is_evaluated_once_per_unseen_incident(spark, tmp_path):
    april = {"exported_at": datetime(2021, 4, 2)}
    exports = [
        update(1, 0),
        update(2, 10),
        update(3, 11, incident_category="Fraud"),
        update(4, 11, **april),
    ]
    exports += [update(5, 1, **april), update(6, 12, **april), update(6, 12, **april)]
    data_dir = write_data_dir(
        tmp_path, incidents_raw=map(incident, range(5)), incident_updates=exports
    )
    scores_df = monthly_model_scores(spark, data_dir).select(
        "period", "row_count", "accuracy"
    )
    assert sorted(collect_tuples(scores_df)) == [
        ("2021-03", 2, 0.5),
        ("2021-04", 1, 1.0),
    ]


def test_forecast_is_comparable_to_baseline_without_data_leakage(spark, large_data):
    counts_df = volume.count_incidents_by_shift(read_clean(spark, large_data))
    forecast_df = volume.forecast(counts_df)
    model_error, baseline_error = volume.report_backtest(forecast_df)
    assert model_error < 1.02 * baseline_error

    rows = collect_dicts(forecast_df)
    assert len(rows) == counts_df.select("police_district").distinct().count() * 56 * 3
    for phase in ("backtest", "future"):
        phase_rows = [row for row in rows if row["phase"] == phase]
        assert all(
            row["forecast_count"] >= 0
            and (row["actual_count"] is None) == (phase == "future")
            for row in phase_rows
        )
        assert sum(row["forecast_count"] for row in phase_rows) == pytest.approx(
            sum(row["yardstick"] for row in phase_rows), 0.05
        )

    backtest_start = min(row["forecast_day"] for row in rows)
    inflated_df = counts_df.selectExpr(
        "* EXCEPT (incidents)",
        f"if(day >= '{backtest_start}', 9, 1) * incidents AS incidents",
    )
    forecast_dfs = (forecast_df, volume.forecast(inflated_df))
    before_df, after_df = (
        df.where("phase = 'backtest'").drop("actual_count") for df in forecast_dfs
    )
    assert_same_rows(collect_dicts(after_df), collect_dicts(before_df))
