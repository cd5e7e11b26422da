"""Tests for column expression helpers."""

import json
import math
import random
import time
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.functions import calendar, draws, json_text, numeric, parsing
from blotter.kernels.json_scan import read_objects


@pytest.fixture
def apply(frame):
    """Return a helper that applies a column function to a list of values, preserving order."""

    def apply_to_values(func, values, data_type="string"):
        df = frame([(value,) for value in values], f"value {data_type}")
        return df.select(func(F.col("value"))).toArrow().column(0).to_pylist()

    return apply_to_values


def test_parse_timestamp_accepts_only_complete_valid_timestamps(apply):
    valid = {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-09-08 00:30:00.25": datetime(2024, 9, 8, 0, 30, 0, 250000),
        "0001-01-01T00:00:00.000001": datetime(1, 1, 1, 0, 0, 0, 1),
    }
    invalid = [
        *[
            "2023-02-29T00:00:00",
            "0000-01-01T00:00:00",
            "2024-01-01T24:00:00",
            "2024-01-01",
        ],
        *[
            "2024-01-01T00:00:60",
            "2024-01-01T00:00:00Z",
            "2024-01-01T00:00:00.1234567",
            "",
            None,
        ],
        *["2024-01-01T00:00:00\n", " 2024-01-01T00:00:00", "2024-1-01T00:00:00"],
    ]
    assert apply(parsing.parse_timestamp, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_number_accepts_only_finite_decimals(apply):
    valid = {" 12 ": 12.0, ".5": 0.5, "5.": 5.0, "+1.5E+3": 1500.0, "-007": -7.0}
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1,002",
        "1d",
        "0x10",
        "1e999",
        "\t1",
        "1\n",
        "١٢",
        None,
    ]
    assert apply(parsing.parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_json_number_enforces_json_syntax(apply):
    values = ["-0.5e1", "0", ".5", "5.", "+1", "01", " 1"]
    assert apply(parsing.parse_json_number, values) == [-5.0, 0.0, *[None] * 5]


def test_parse_code_rejects_non_digits_and_overflow(apply):
    values = ["007", "0" * 30 + "1", "2147483648", "-1", "+1", "1.0", " 1", ""]
    assert apply(lambda col: parsing.parse_code(col, "int"), values) == [
        7,
        1,
        *[None] * 6,
    ]


def test_parse_boolean_matches_only_case_insensitive_true(apply):
    values = ["TRUE", "tRue", "1", "Y", " true", "true\n", None]
    assert apply(parsing.parse_boolean, values) == [True, True, *[False] * 5]


def test_season_and_day_period_boundaries(apply):
    months = [datetime(2024, month, 1) for month in (2, 3, 5, 6, 8, 9, 11, 12)]
    assert apply(calendar.season, [*months, None], "timestamp_ntz") == [
        *[
            "Winter",
            "Spring",
            "Spring",
            "Summer",
            "Summer",
            "Autumn",
            "Autumn",
            "Winter",
            None,
        ]
    ]
    times = [
        datetime(2024, 1, 1, *time) for time in ((5, 59), (6, 0), (12, 0), (18, 0))
    ]
    assert apply(calendar.day_period, times, "timestamp_ntz") == list(
        calendar.DAY_PERIODS
    )


def test_weekday_sine_starts_the_week_on_sunday(apply):
    monday_to_sunday = [
        0.974928,
        0.433884,
        -0.433884,
        -0.974928,
        -0.781831,
        0,
        0.781831,
    ]
    sines = apply(calendar.weekday_sine, range(7), "int")
    assert sines == pytest.approx(monday_to_sunday, abs=1e-6)


def test_digamma_matches_harmonic_number_identity(apply):
    counts = [1, 2, 3, 10, 1000]
    expected = [sum(1 / i for i in range(1, n)) - np.euler_gamma for n in counts]
    actual = apply(lambda _: numeric.digamma("value"), counts, "bigint")
    assert actual == pytest.approx(expected, abs=1e-9)


def test_all_finite_rejects_nan_infinity_and_null(apply):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    actual = apply(lambda _: numeric.all_finite(["value"]), values, "double")
    assert actual == [True, True, *[False] * 4]


def test_random_draws_are_uniform_uncorrelated_and_yield_poisson_counts(spark):
    df = spark.range(50_000).select(
        draws.uniform(1, "a", "id").alias("a"), draws.uniform(1, "b", "id").alias("b")
    )
    samples = df.withColumn("copies", draws.poisson_count("a")).toArrow().to_pandas()
    assert np.abs(np.sort(samples.a) - np.linspace(0, 1, len(samples))).max() < 0.01
    assert abs(samples.a.corr(samples.b)) < 0.02
    assert [samples.copies.mean(), samples.copies.var()] == pytest.approx(
        [1, 1], abs=0.03
    )


def _parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def test_json_parsers_accept_same_inputs_as_strict_parser(apply):
    # Fuzz the parsers with randomly corrupted synthetic JSON.
    record = '{"a": "x\\"y", "n": {"k": [1, true]}, "b": [2], "a": "last"}'
    fragments = [*"[]{}\",:\\' \n", "NaN", "null", "1", ",null]", "]}", "//", "\t"]
    rng = random.Random(5)
    texts = [
        "",
        "null",
        "[]",
        "{}",
        "[null]",
        "[[]]",
        f"{record}{record}",
        f"{record},{record}",
    ]
    for _ in range(3000):
        text = rng.choice([record, f"[{record}, {record}]"])
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *fragments])
                + text[pos + rng.randint(0, 2) :]
            )
        texts.append(text)

    objects = apply(lambda col: json_text.parse_object(col, ["a", "b"]), texts)
    arrays = apply(lambda col: json_text.parse_objects(col, ["a", "b"]), texts)
    for text, parsed_object, parsed_array in zip(texts, objects, arrays, strict=True):
        expected = _parse_strict_json(text)
        is_object_array = isinstance(expected, list) and all(
            isinstance(item, dict) for item in expected
        )
        assert (parsed_object is not None) == isinstance(expected, dict), text
        assert (parsed_array is not None) == is_object_array, text
        if parsed_object and isinstance(expected.get("a"), str):
            assert parsed_object["a"] == expected["a"]


def test_object_entries_keeps_last_value_for_duplicate_keys(apply):
    text = '{"a": 1, "A": null, "b": {"c": [1]}, "a": "\\n"}'
    [entries] = apply(json_text.object_entries, [text])
    assert {entry["key"]: entry["value"] for entry in entries} == {
        "a": "\n",
        "A": None,
        "b": '{"c":[1]}',
    }
    assert len(entries) == 3


def test_object_entries_preserves_numeric_range_and_precision(apply):
    values = ["1e999", "[1e-999]", "0.12345678901234567890123", "0.25"]
    actual = apply(json_text.object_entries, [f'{{"a": {value}}}' for value in values])
    assert [entries[0]["value"] for entries in actual] == values


def test_object_entries_scales_linearly_with_key_count(apply):
    def measure_runtime(num_keys):
        unique_keys_json = json.dumps(dict.fromkeys(range(num_keys), 1))
        start_time = time.perf_counter()
        actual = apply(
            json_text.object_entries,
            [unique_keys_json, unique_keys_json[:-1] + ', "0": 2}'],
        )
        assert list(map(len, actual)) == [num_keys, num_keys]
        return time.perf_counter() - start_time

    assert 8 * measure_runtime(10_000) > min(
        measure_runtime(40_000), measure_runtime(40_000)
    )


def test_read_objects_accepts_same_inputs_as_json_module():
    rng = random.Random(0)
    valid_tokens = (
        '[ { "a" : [ 1.5 , { "b" : null } ] , "c" : "x" , "a" : true } , { } ]'.split()
    )
    for _ in range(5000):
        tokens = list(valid_tokens)
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 4)] = rng.choices(
            valid_tokens, k=rng.randint(0, 2)
        )
        try:
            expected = json.loads(" ".join(tokens))
        except ValueError:
            expected = None
        actual = read_objects(" ".join(tokens), listed=True)
        if isinstance(expected, list) and all(
            isinstance(item, dict) for item in expected
        ):
            assert list(map(list, actual)) == list(map(list, expected))
        else:
            assert actual is None


def test_parse_number_returns_null_at_overflow_boundary(frame):
    cases = {
        "9" * 308: float("9" * 308),
        "9" * 309: None,
        "1E999": None,
        "-1e999": None,
    }
    df = frame([(text,) for text in cases], "text string")
    assert (
        dict(df.select("text", parsing.parse_number(F.col("text"))).collect()) == cases
    )


def test_parse_boolean_does_not_use_regex(frame):
    cases = {"tRuE": True, "true\n": False, " true": False, "": False, None: False}
    parsed_col = parsing.parse_boolean(F.col("text"))
    df = frame([(text,) for text in cases], "text string")
    assert dict(df.select("text", parsed_col).collect()) == cases
    assert "rlike" not in str(parsed_col).lower()
