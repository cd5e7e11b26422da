"""Edge-case input rows for tests. All rows, including the corrupted texts, are synthetic."""

import json
import math
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from blotter.columns import FEATURES, SERVING_FEATURES
from blotter.sources.tables import RAW_INCIDENT_SCHEMA, SCHEMAS

_BASE_INCIDENT = {
    "case_number": "ZZ1",
    "incident_date": "2024-09-10T12:00:00.000",
    "block": "001XX N TEST ST",
    "iucr": "0100",
    "primary_type": "PILFERAGE",
    "description": "PLAIN",
    "location_description": "FLAT",
    "arrest": "false",
    "domestic": "false",
    "beat": 111,
    "district": 1,
    "ward": 1,
    "community_area": 1,
    "fbi_code": "01",
    "x_coordinate": "980000",
    "y_coordinate": "1250000",
    "latitude": "40.1",
    "longitude": "-88.35",
    "updated_on": datetime(2024, 9, 11),
}
_LOGGED_AT = datetime(2025, 7, 20)


def incident(incident_id, **overrides):
    """Build a raw incident as a dict with keys in schema order."""
    values = _BASE_INCIDENT | {"incident_id": incident_id} | overrides
    return {name: values[name] for name in RAW_INCIDENT_SCHEMA}


def make_page_body(*records):
    """Serialize raw incidents as the JSON body of a portal page."""
    return json.dumps(records, default=datetime.isoformat)


def instance(**overrides):
    """Build the feature dict for one scoring request."""
    return dict.fromkeys(SERVING_FEATURES, 0.25) | overrides


def _make_feature_row(row_id, **overrides):
    base_fields = {
        "row_id": row_id,
        "run_date": date(2022, 11, 1),
        "split": "train",
        "arrest": True,
    }
    return base_fields | dict.fromkeys(FEATURES, 0.5) | overrides


def _make_request_row(request_id, endpoint, body):
    return {
        "request_id": request_id,
        "received_at": _LOGGED_AT,
        "endpoint": endpoint,
        "body": body,
    }


_JULY_TIMESTAMPS = {"incident_date": "2025-07-01 00:00:00", "updated_on": _LOGGED_AT}

EDGE_CASE_ROWS = {
    "incidents": [
        *[incident(1)] * 300,
        incident(2),
        incident(
            2, updated_on=datetime(2024, 10, 1), arrest="TRUE", description="OTHER"
        ),
        incident(3, **dict.fromkeys(set(_BASE_INCIDENT) - {"updated_on"})),
        incident(4, incident_date="2024-09-08 00:30:00", fbi_code="a b", iucr="café"),
        incident(
            5, incident_date="2024-02-30T00:00:00", fbi_code="A_B", iucr="cafe\u0301"
        ),
        incident(
            6,
            incident_date="2025-02-01T00:00:00",
            fbi_code="A B",
            x_coordinate=" .98e6 ",
        ),
        incident(7, incident_date="2025-02-01T00:00:00.000001", x_coordinate="1e999"),
        incident(
            8, incident_date="2024-08-01 00:00:00", description=' "a",\r\nb\\ \rc\n'
        ),
        incident(
            9, incident_date="2025-03-01 00:00:00", beat=None, ward=5, latitude="84"
        ),
        incident(
            9,
            incident_date="1500-03-01 00:00:00",
            updated_on=_LOGGED_AT.replace(microsecond=7),
        ),
        incident(
            10, x_coordinate="-5e8", y_coordinate="0", latitude="0", longitude="-117"
        ),
        incident(11, primary_type="", description="", arrest="", longitude="-56.9"),
    ],
    "portal_pages": [
        {"page_id": -number, "fetched_at": _LOGGED_AT, "body": body}
        for number, body in enumerate(
            [
                make_page_body(
                    incident(1, **_JULY_TIMESTAMPS),
                    incident(1, **_JULY_TIMESTAMPS, block="LATER IN THE PAGE"),
                ),
                make_page_body(
                    incident(2),
                    incident(None, **_JULY_TIMESTAMPS),
                    incident("12x", **_JULY_TIMESTAMPS),
                    {},
                ),
                make_page_body(
                    incident(
                        12, **_JULY_TIMESTAMPS, x_coordinate=None, beat="99999999999"
                    )
                ),
                make_page_body(
                    incident(
                        13, **_JULY_TIMESTAMPS, iucr="NEW", beat=None, primary_type=None
                    )
                ),
                make_page_body(incident(14, incident_date="2025-08-01 00:00:00")),
                make_page_body(incident(15, **_JULY_TIMESTAMPS), 7),
                make_page_body(incident(16, **_JULY_TIMESTAMPS)) + " trailing",
                "[]",
                None,
            ],
            start=1,
        )
    ],
    "patrol_posts": [
        {
            "post_id": -number,
            "district": None,
            "x_coordinate": x,
            "y_coordinate": "1250000",
        }
        for number, x in enumerate(
            ["979990", "980010", "n/a", *["970000"] * 60], start=1
        )
    ],
    "feature_rows": [
        *[_make_feature_row(-number) for number in range(10, 30)],
        _make_feature_row(-1, iucr_freq=math.nan),
        _make_feature_row(-2, beat_freq=-math.inf, split="test"),
        _make_feature_row(-3, arrest=None, day_of_week_sin=None),
        _make_feature_row(-4, split="test"),
        _make_feature_row(-5, run_date=date(2022, 12, 1), split="Test"),
        _make_feature_row(-6, run_date=date(2020, 1, 1), split="other", ward_freq=None),
    ],
    "scoring_requests": [
        *[
            _make_request_row(
                -1, "/predict", json.dumps(instance(note="é" * 600, extra=[1, None]))
            )
        ]
        * 3,
        _make_request_row(
            -2,
            "/predict/batch",
            json.dumps({"instances": [instance(iucr_freq="0.25")]}),
        ),
        _make_request_row(
            -3, "/predict/batch", json.dumps({"instances": json.dumps([instance()])})
        ),
        _make_request_row(
            -4, "/predict/batch", json.dumps({"instances": [instance(), None]})
        ),
        _make_request_row(-5, "/predict", json.dumps([instance()])),
    ],
    "logged_scores": [
        {
            "case_id": case_id,
            "run_id": "é",
            "split": "test",
            "arrest": arrest,
            "probability": score,
        }
        for case_id, (arrest, score) in enumerate(
            [
                (True, 0.0),
                (False, 1.0),
                (True, 0.49996),
                (None, 0.03125),
                (True, math.nan),
            ]
        )
    ],
}


def copy_tables_with_edge_cases(source_dir: Path, target_dir: Path) -> str:
    """Copy the library's input tables to `target_dir`, appending `EDGE_CASE_ROWS`."""
    for name in [*SCHEMAS, "feature_rows"]:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
