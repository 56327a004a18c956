"""A small edge-case dataset covering ties, nulls, look-alike names and key skew.

All rows are synthetic, and the invalid values and malformed documents are intentional.
"""

import json
from datetime import datetime
from random import Random

from beatbook.functions.epoch import MS_PER_DAY
from tests.builders import (
    csv_text,
    fields,
    incident,
    to_epoch_millis,
    staged_record,
    update,
)

# Names with special meaning to a reader or writer, and distinct names that look alike. The last two sort differently
# by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = (
    *(
        "Other",
        "Unknown",
        "null",
        "ALL",
        "",
        " ",
        'a "b", c\\',
        "two\nlines",
        "cr\r\nlf",
        "#x",
    ),
    *("theft", "Theft ", "Café", "Café", "Ａ", "\U0001f6a8"),
)

_EDGE_CASE_TIMESTAMPS = (
    *(
        to_epoch_millis("2021-03-09 19:05:00") + days * MS_PER_DAY + offset_ms
        for days in (0, 7, 14, 365)
        for offset_ms in (-1, 0, 1)
    ),
    to_epoch_millis("2022-03-13 02:30:00"),
    to_epoch_millis("2022-11-06 08:30:00.999"),
    to_epoch_millis("2022-11-06 09:30:00"),
    to_epoch_millis("2018-01-01"),
    to_epoch_millis("2020-02-29 23:59:59.999"),
    to_epoch_millis("1969-07-20 20:17:00"),
)

_EDGE_CASE_IDS = (
    " 7 ",
    "+7",
    "007",
    "6.5",
    "0.7e1",
    "7.",
    "-2.5",
    ".4",
    "9223372036854775807",
    "9223372036854775807.5",
    "7 7",
)
_BAD_FIELDS = {
    "incident_datetime": (
        "2021/02/30 07:05:00 PM",
        "2021/03/09 12:30:00 AM",
        "2021/03/09 19:05:00 PM",
        "",
    ),
    "incident_date": ("2021/02/29", "2020/02/29", "2021-03-09", "2021/3/9"),
    "incident_time": ("24:00", "23:59:59", "7:05", "19:05\n"),
    "incident_year": ("2017", "2018", " +2021 ", "2021.0", "40000", None),
    "incident_day_of_week": ("", "Wednesday!!", "\U0001f6a8" * 10),
    "incident_category": ("", None, " ", "x" * 100, "x" * 101),
    "incident_code": ("2147483648", "-1", "٣"),
    "incident_description": (
        'said "no", twice\r\n\r\nand left\\',
        "null",
        "  padded  ",
        "y" * 30_000,
    ),
    "filed_online": ("TRUE", " true", "t", None),
    "latitude": (
        "37",
        "38.5",
        "38.500001",
        "NaN",
        "3.775e1",
        "Infinity",
        "37.7d",
        None,
    ),
    "longitude": ("-122", "-123.6", "west"),
    "cnn": ("1e30", "junk", "12345678901234567.5"),
}


def _random_incident_overrides(rng: Random) -> dict:
    def skewed_choice(common_value, *alternatives):
        return common_value if rng.random() < 0.35 else rng.choice(alternatives)

    event_time_ms = skewed_choice(
        _EDGE_CASE_TIMESTAMPS[1], None, *_EDGE_CASE_TIMESTAMPS
    )
    delay_ms = rng.choice(
        (-1, 0, 1, 90_500, MS_PER_DAY, MS_PER_DAY + 1, 900 * MS_PER_DAY)
    )
    return {
        "incident_datetime": event_time_ms,
        "incident_date": skewed_choice(event_time_ms, None, 0),
        "incident_time": skewed_choice(33_300_000, None, 0, MS_PER_DAY - 1),
        "incident_year": skewed_choice(2021, 2018, 2020, 2022),
        "incident_day_of_week": skewed_choice(
            "Tuesday", "Sunday", "MONDAY", "Mon", "null"
        ),
        "report_datetime": (
            None if rng.random() < 0.1 else (event_time_ms or 0) + delay_ms
        ),
        "incident_id": skewed_choice(1, None, *range(20)),
        "incident_number": skewed_choice(5, None, *range(-3, 120)),
        "cad_number": skewed_choice(None, None, *range(150)),
        "filed_online": rng.choice((True, False, None)),
        "incident_category": skewed_choice("Theft", *EDGE_CASE_NAMES),
        "resolution": skewed_choice(
            "Open or Active", None, "open or active", "Arrest", ""
        ),
        "intersection": skewed_choice("A \\ B", None, "a \\ b", "B \\ A"),
        "cnn": skewed_choice(100, None, *range(14)),
        "police_district": skewed_choice("Harbor", None, *EDGE_CASE_NAMES),
        "analysis_neighborhood": skewed_choice("Old Town", None, *EDGE_CASE_NAMES),
        "latitude": skewed_choice(
            37.7511,
            None,
            37.0,
            38.5,
            *(37.7500371 + 0.00201713 * step for step in range(9)),
        ),
        "longitude": skewed_choice(
            -122.4211,
            None,
            -123.5,
            -122.0,
            *(-122.4200913 - 0.00203171 * step for step in range(9)),
        ),
    }


def _build_text_records() -> list[dict]:
    overrides = [
        {name: value} for name, values in _BAD_FIELDS.items() for value in values
    ]
    return [
        fields(7, latitude="north"),
        *(
            fields(row_id, resolution=row_id)
            for row_id in (*_EDGE_CASE_IDS, "", None, "Row ID")
        ),
        *(fields(100 + index, **override) for index, override in enumerate(overrides)),
        *(fields(50, point=point) for point in (None, "") * 15),
    ]


def _build_csv_files() -> list[dict]:
    records = _build_text_records()
    ragged_rows = [
        ["too", "short"],
        [*fields(1).values(), ""],
        [" "],
        fields(2),
        [""] * 35,
    ]
    contents = (
        "﻿" + csv_text(records[20:], "\r\n"),
        csv_text(records[:30]).removesuffix("\n"),
        "\n\r\n" + csv_text(ragged_rows, "\n\n"),
        "",
        "﻿",
        csv_text([]),
        csv_text(records[:30]),
    )
    return [
        {"file_id": 9 - index, "file_name": "day.csv", "content": text}
        for index, text in enumerate(contents)
    ]


def _build_model_runs() -> list[dict]:
    scores = {"accuracy": 0.123456, "weighted_f1": 0.25}
    documents = (
        json.dumps(
            {
                "naive_bayes": scores,
                "linear_svc": scores,
                "config": {"top_n_categories": 10, "cv_folds": 2.5},
            }
        ),
        json.dumps(
            {
                "random_forest": {"accuracy": "0.5", "weighted_f1": 1},
                "linear_svc": [],
                "x": scores,
            },
            indent=2,
        ),
        json.dumps({"random_forest": {}, "naive_bayes": None, "config": 5}),
        json.dumps({"random_forest": scores})[:-1],
        json.dumps({"random_forest": scores}) + "}",
        "[]",
        "",
        None,
    )
    end_times = (datetime(2024, 2, 1), datetime(2024, 2, 1), None, datetime(2024, 1, 1))
    names = (["Theft", None, "Unknown"], ["Theft", "Other", "Theft"], None, [])
    return [
        {
            "run_id": run,
            "finished_at": end_times[min(run, 3)],
            "class_names": names[run % 4],
            "metrics_json": document,
        }
        for run, document in enumerate(documents)
    ]


def _build_zones() -> list[dict]:
    square = [(37.7, -122.5), (37.7, -122.4), (37.8, -122.4), (37.8, -122.5)]
    rings = (
        square,
        [*reversed(square), square[-1]],
        [square[0], None, square[2], (None, -122.0), square[1], square[3]],
        [
            (37.749, -122.44),
            (37.77, -122.44),
            (37.7555, -122.4275),
            (37.77, -122.41),
            (37.749, -122.41),
        ],
        [(-80.0, -170.0), (85.0, -170.0), (0.0, 170.0)],
        square[:2],
        [],
    )
    polygons = [
        [vertex and {"latitude": vertex[0], "longitude": vertex[1]} for vertex in ring]
        for ring in rings
    ]
    return [
        {"zone_id": zone_id, "zone_name": "Ward", "ring": ring}
        for zone_id, ring in enumerate([*polygons, None])
    ]


def build_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every input table."""
    rng = Random(7)
    raw_rows = [
        incident(row_id, **_random_incident_overrides(rng)) for row_id in range(-5, 300)
    ]
    updates = [
        update(update_id, rng.randrange(280, 320), **_random_incident_overrides(rng))
        for update_id in range(120)
    ]
    timestamps = (
        datetime(2022, 3, 13, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 5_000),
        None,
    )
    times = ("09:15:00", "24:00:00", "9:15", "", None, "23:59:59")
    epoch_strings = (
        "1652553000999",
        " -1500 ",
        "+0",
        "",
        None,
        "1e3",
        "253402300800000",
        "9" * 20,
    )
    classes = (None, -1, 0, 0, 1, 2, 3)
    return {
        "incidents_raw": raw_rows,
        "incident_updates": rng.sample(updates + updates[:30], 150),
        "incidents_typed": [
            incident(
                row_id,
                incident_datetime=ts,
                incident_date=ts,
                report_datetime=ts,
                incident_time=time,
            )
            for row_id, (ts, time) in enumerate(zip(timestamps * 2, times, strict=True))
        ],
        "incidents_raw_text": [
            incident(row_id, filed_online=rng.choice(("TRUE", "true ", "1", None)))
            | dict.fromkeys(
                (
                    "incident_datetime",
                    "incident_date",
                    "incident_time",
                    "report_datetime",
                ),
                text,
            )
            for row_id, text in enumerate(epoch_strings)
        ],
        "incident_staging": [
            staged_record(3 * index, **record)
            for index, record in enumerate(_build_text_records())
        ][::-1],
        "incident_csv_files": _build_csv_files(),
        "prediction_log": [
            {
                "run_id": rng.choice((0, 1, 1, 2, 3, 99)),
                "model": rng.choice(
                    (
                        "random_forest",
                        "linear_svc",
                        "naive_bayes",
                        "Random Forest",
                        "trial",
                    )
                ),
                "label": rng.choice(classes),
                "prediction": rng.choice(classes),
                "police_district": rng.choice((None, *EDGE_CASE_NAMES)),
            }
            for _ in range(200)
        ],
        "model_runs": _build_model_runs(),
        "district_centroids": [
            {"police_district": name, "latitude": latitude, "longitude": -122.43}
            for name, latitude in (
                ("Unknown", 37.76),
                ("Harbor", 37.76),
                ("Café", 37.5),
                ("Nowhere", 10.0),
            )
        ],
        "zone_boundaries": _build_zones(),
    }
