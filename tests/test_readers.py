"""Tests for the incident, portal page, CSV and request readers. Malformed inputs are synthetic."""

import json
import random
import re
from datetime import datetime

import pytest

from blotter.errors import DataQualityError
from blotter.queries.ingestion import read_landed_csv
from blotter.sources.csv_files import read_csv, read_csv_texts, write_csv
from blotter.sources.incidents import count_parse_failures, parse_raw_incidents
from blotter.sources.portal import read_pages
from blotter.sources.requests import (
    with_request_status,
    explode_instances,
    validate_requests,
)
from blotter.sources.tables import RAW_INCIDENT_SCHEMA
from tests.odd_rows import instance
from tests.support import assert_rows_equal, connect_duckdb


def test_parse_failures_are_counted_and_raise_in_strict_mode(frame):
    raw_df = frame(
        [("2024-01-01T00:00:00", "1", "False"), ("soon", "n/a", "Y"), (None, "", None)],
        "incident_date string, x_coordinate string, arrest string",
    )
    assert count_parse_failures(raw_df) == {
        "incident_date": 1,
        "x_coordinate": 2,
        "arrest": 1,
    }
    with pytest.raises(DataQualityError, match="1 values of incident_date"):
        parse_raw_incidents(raw_df, strict=True)
    assert (
        parse_raw_incidents(raw_df.filter("x_coordinate != 'n/a'"), strict=True).count()
        == 2
    )


def test_read_pages_preserves_numeric_literals_and_ignores_unknown_keys(frame):
    nested_json = "[" * 50_000 + "]" * 50_000
    bodies = [
        '[{"block": 1e3}, {"block": 1.10}, {"block": 1e999}, {"block": {"a" : [1.50]}}]',
        '[{"beat": -0, "bl\\u006fck": 1.10}]',
        '[{"bl\\u006fck": 2.50}]',
        f'[{{"other": {nested_json}, "beat": 1}}]',
        f'[{{"other": {"9" * 5000}, "beat": 2}}]',
        f'[{{"other": {nested_json[:-1]}, "beat": 3}}]',
    ]
    records_df, rejected_df = read_pages(
        frame(enumerate(bodies), "page_id bigint, body string")
    )
    assert_rows_equal(
        records_df.select("page_id", "block", "beat"),
        [(0, text, None) for text in ("1e3", "1.10", "1e999", '{"a":[1.50]}')]
        + [(1, "1.10", None), (2, "2.50", None), (3, None, 1), (4, None, 2)],
    )
    assert_rows_equal(rejected_df.select("page_id"), [(5,)])


def test_read_pages_parses_records_or_rejects_entire_page(frame):
    bodies = [
        '[{"incident_id": 7, "beat": "007", "arrest": true, "Block": "x"}, {"block": ""}]',
        '[{"incident_id": "1", "incident_id": null, "beat": 1.5, "block": {"a": [1]}}]',
        "[]",
        '{"incident_id": "1"}',
        '[{"incident_id": "1"}, null]',
        '[{"incident_id": "1"}',
        None,
    ]
    records_df, rejected_df = read_pages(
        frame(enumerate(bodies), "page_id bigint, body string")
    )
    assert_rows_equal(
        records_df.select(
            "page_id", "record_index", "incident_id", "beat", "arrest", "block"
        ),
        [
            (0, 0, 7, 7, "true", None),
            (0, 1, None, None, None, ""),
            (1, 0, None, None, None, '{"a":[1]}'),
        ],
    )
    assert_rows_equal(rejected_df, list(enumerate(bodies))[3:])


def _split_csv_reference(text):
    """Split CSV text into records with a state machine; a trailing None marks an unclosed quote."""
    records, fields, state = [], [""], "line start"
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), "\n"]:
        if state == "quoted":
            if token == '"':
                state = "closed"
            else:
                fields[-1] += token
        elif token in ("\n", "\r\n"):
            if state != "line start":
                records.append(fields)
            fields, state = [""], "line start"
        elif token == ",":
            fields, state = [*fields, ""], "field start"
        elif token == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        else:
            fields[-1] += token
            state = "bare"
    return [*records, None] if state == "quoted" else records


def _read_csv_reference(files, columns):
    accepted, rejected = [], []
    for file_id, text in files:
        header, *records = _split_csv_reference(text) or [[]]
        for record in [None] if header is None else records:
            if record is None or len(record) != len(header):
                rejected.append(
                    (file_id, "field_count" if record else "unclosed_quote")
                )
            else:
                values = dict(zip(reversed(header), reversed(record), strict=True))
                accepted.append(
                    (file_id, *[values.get(name) or None for name in columns])
                )
    return accepted, rejected


def test_csv_columns_are_resolved_by_header_per_file(frame):
    texts = [
        'b,a,a,z\r\n\r\n"1,""x""\n",5" pipe,second,\r\nshort\n, \\ ,,\n'
        '"never closed,1,2,3\n1,2,3,4',
        "\n\na\n1",
        "a,b\n",
        "",
    ]
    files_df = frame(enumerate(texts), "file_id int, csv_text string")
    accepted_df, rejected_df = read_csv_texts(files_df, ["a", "b"])
    assert_rows_equal(
        accepted_df, [(0, '5" pipe', '1,"x"\n'), (0, " \\ ", None), (1, "1", None)]
    )
    assert_rows_equal(
        rejected_df,
        [
            (0, "field_count", "short"),
            (0, "unclosed_quote", '"never closed,1,2,3\n1,2,3,4'),
        ],
    )


def test_csv_reader_matches_reference_parser_on_random_input(frame):
    rng = random.Random(3)
    tokens = [
        "a",
        "b",
        "é",
        " ",
        "\\",
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\u2028",
    ]
    headers = ["a,b\n", '"b",a\r\n', "a\n", ""]
    texts = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=25)) for _ in range(1500)
    ]
    texts.append('a,b\n"' + 'long ""text""\n' * 50_000 + '",1')
    files = list(enumerate(texts))
    accepted_df, rejected_df = read_csv_texts(
        frame(files, "file_id int, csv_text string"), ["a", "b"]
    )
    expected_accepted, expected_rejected = _read_csv_reference(files, ["a", "b"])
    assert_rows_equal(accepted_df, expected_accepted)
    assert_rows_equal(rejected_df.drop("record"), expected_rejected)


def test_read_landed_csv_matches_reference_parser(spark, medium_dir):
    string_cols = [
        name for name, dtype in RAW_INCIDENT_SCHEMA.items() if dtype == "string"
    ]
    files = (
        connect_duckdb(medium_dir)
        .sql("SELECT file_id, csv_text FROM landed_files")
        .fetchall()
    )
    expected, _ = _read_csv_reference(files, [*string_cols, "incident_id"])
    records_df = read_landed_csv(spark, medium_dir)
    assert_rows_equal(
        records_df.selectExpr("file_id", *string_cols, "string(incident_id)"), expected
    )


def test_csv_round_trip_is_lossless_except_for_empty_strings(spark, frame, folder):
    rng = random.Random(4)
    tokens = [*'a,"\\ \t\n\r#é🚲\x00\ufeff', "\r\n", "NaN", "null", '""']
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(3000)]
    timestamp = datetime(2024, 9, 8, 0, 30, 0, 1)
    rows = [(text, i, text, timestamp) for i, text in enumerate(texts)] + [(None,) * 4]
    schema = "first string, number int, second string, time timestamp_ntz"
    write_csv(frame(rows, schema), folder)
    expected = [[None if value == "" else value for value in row] for row in rows]
    assert_rows_equal(read_csv(spark, folder, schema), expected)


def test_request_validation_assigns_first_matching_status(frame):
    valid_body = json.dumps(instance())

    def make_batch_body(instances):
        return json.dumps({"instances": instances})

    cases = [
        ("/predict/", None, "unknown_endpoint", None),
        ("/predict", None, "bad_json", None),
        ("/predict", valid_body[:-1], "bad_json", None),
        ("/predict", valid_body + valid_body, "bad_json", None),
        ("/predict", f"[{valid_body}]", "bad_json", None),
        ("/predict", valid_body.replace("0.25", "NaN", 1), "bad_json", None),
        ("/predict/batch", valid_body, "bad_shape", None),
        ("/predict/batch", make_batch_body(instance()), "bad_shape", None),
        ("/predict/batch", make_batch_body(f"[{valid_body}]"), "bad_shape", None),
        ("/predict/batch", '{"instances": [], "instances": 5}', "bad_shape", None),
        ("/predict/batch", make_batch_body([1] * 1001), "too_many", None),
        (
            "/predict/batch",
            make_batch_body([instance(), valid_body]),
            "bad_feature",
            None,
        ),
        ("/predict", make_batch_body([instance()]), "bad_feature", None),
        ("/predict", valid_body.replace("0.25", "1e999", 1), "bad_feature", None),
        ("/predict", valid_body.replace("iucr", "IUCR"), "bad_feature", None),
        *[
            ("/predict", json.dumps(instance(iucr_freq=value)), "bad_feature", None)
            for value in (None, True, [1], "high", " 1", "NaN")
        ],
        ("/predict", '{"iucr_freq": "high", ' + valid_body[1:], "ok", 1),
        (
            "/predict",
            json.dumps(instance(iucr_freq="1e-3", instances="[", note='"[')),
            "ok",
            1,
        ),
        ("/predict/batch", make_batch_body([]), "ok", 0),
        ("/predict/batch", make_batch_body([instance()] * 1000), "ok", 1000),
    ]
    requests_df = frame(
        [(request_id, *case[:2]) for request_id, case in enumerate(cases)],
        "request_id int, endpoint string, body string",
    )
    status_df = with_request_status(requests_df).selectExpr(
        "request_id", "status", "array_size(instances)"
    )
    assert_rows_equal(
        status_df, [(request_id, *case[2:]) for request_id, case in enumerate(cases)]
    )

    accepted_df, rejected_df = validate_requests(requests_df)
    assert rejected_df.count() == len(cases) - 4
    assert_rows_equal(
        explode_instances(accepted_df).groupBy("iucr_freq").count(),
        [(0.25, 1001), (1e-3, 1)],
    )
