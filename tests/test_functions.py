from __future__ import annotations

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opsloom.functions import numbers, text, times, variants
from opsloom.functions.columns import named
from tests.support import create_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", zip(values))
    return df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_to_number_parses_only_finite_decimal_strings(spark):
    valid = {"12": 12.0, " -1.5 ": -1.5, "+.5": 0.5, "2.": 2.0, "1E3": 1000.0}
    invalid = [
        None,
        "",
        "No Data",
        "Infinity",
        "NaN",
        "1e999",
        "1,5",
        "1d",
        "0x10",
        "1\n",
        "\t1",
    ]
    assert_maps(spark, numbers.to_number, valid | dict.fromkeys(invalid))


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    expected = {value: value // 7 for value in (-8, -7, -1, 0, 6, 2**62 + 3)}
    assert_maps(spark, lambda value: numbers.floor_div(value, 7), expected, "bigint")


def test_clean_text_truncates_before_stripping_characters(spark):
    expected = {
        "a" * 189: "a" * 189,
        "a" * 191: "a" * 190,
        "é" + "a" * 190: "a" * 189,
        "😀" + "a" * 190: "a" * 189,
        "café\nbar\x7f": "cafbar\x7f",
        " kept ": " kept ",
        "é": None,
        None: None,
    }
    assert_maps(spark, text.clean_text, expected)


def test_fill_not_available_replaces_blanks_only_when_enabled(spark):
    assert_maps(
        spark, text.fill_not_available, {None: "Not Available", "": "", " ": " "}
    )
    expected = {
        None: "Not Available",
        "": "Not Available",
        " ": "Not Available",
        "\t": "\t",
    }
    assert_maps(
        spark, lambda value: text.fill_not_available(value, blanks=True), expected
    )


def test_sydney_time_follows_daylight_saving(spark):
    expected = {
        "2024-01-15 13:30:00": datetime(2024, 1, 16, 0, 30),
        "2024-07-01 00:00:00": datetime(2024, 7, 1, 10),
        "2024-04-06 15:30:00": datetime(2024, 4, 7, 2, 30),
        "2024-04-06 16:30:00": datetime(2024, 4, 7, 2, 30),
        "2024-10-05 16:00:00": datetime(2024, 10, 6, 3),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 13, 30),
        "2024-02-30 10:00:00": None,
        "0000-01-01 00:00:00": None,
        "": None,
    }
    assert_maps(
        spark,
        lambda value: times.utc_to_local(times.parse_stored_time(value)),
        expected,
    )


def test_display_dates_are_parsed_strictly(spark):
    invalid = [
        "31-04-2024 10:00:00",
        "1-04-2024 10:00:00",
        "2024-04-01 10:00:00",
        "01-04-2024",
    ]
    expected = {"29-02-2024 23:59:59": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert_maps(spark, times.parse_display_date, expected)


def test_parse_change_time_rounds_to_microseconds_and_ignores_utc_offset(spark):
    expected = {
        "2024-01-02T03:04:05.1234567+10:00": "2024-01-02 03:04:05.123457",
        "2024-01-02T03:04:05.1234564+10:00": "2024-01-02 03:04:05.123456",
        "2024-12-31T23:59:59.9999995+00:00": "2025-01-01 00:00:00.000000",
        "2024-03-10T02:04:05.123Z": "2024-03-10 02:04:05.123000",
        "2024-01-02T03:04:05.123456Z": "2024-01-02 03:04:05.123456",
        "": "1900-01-01 00:00:00.000000",
        "2024-01-02T03:04:05+10:00": None,
        "unknown": None,
    }
    assert_maps(
        spark,
        lambda value: times.format_micros(times.parse_change_time(value)),
        expected,
    )


def test_format_duration_includes_all_four_units(spark):
    expected = {
        0: "0d 0h 0m 0s",
        93_604: "1d 2h 0m 4s",
        86_399: "0d 23h 59m 59s",
        None: None,
    }
    assert_maps(spark, times.format_duration, expected, "bigint")


def test_business_seconds_excludes_nights_and_dst_transition_weekend(spark):
    friday_16_00 = times.time_literal(datetime(2024, 4, 5, 5))
    expected = {
        "2024-04-05 05:00:01": 1,
        "2024-04-06 20:00:00": 3600,
        "2024-04-08 00:00:00": 7200,
    }

    def business_seconds_since_friday(end):
        return times.business_seconds(friday_16_00, times.parse_stored_time(end))

    assert_maps(spark, business_seconds_since_friday, expected)


def test_report_month_is_previous_utc_month():
    assert times.report_month_bounds(datetime(2024, 1, 15)) == (
        date(2023, 12, 1),
        date(2024, 1, 1),
    )
    april_in_utc = datetime(2024, 5, 1, 5, tzinfo=timezone(timedelta(hours=10)))
    assert times.report_month_bounds(april_in_utc)[0] == date(2024, 3, 1)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.integers(-(10**12), 10**13), min_size=20, max_size=50))
def test_epoch_millisecond_conversions_match_python(spark, values):
    epoch = datetime.fromtimestamp(0, UTC).replace(tzinfo=None)
    timestamps = [epoch + timedelta(milliseconds=value) for value in values]

    def convert_millis(value):
        timestamp = times.millis_to_time(value)
        return F.struct(
            timestamp, times.millis_to_day(value), times.time_to_micros(timestamp)
        )

    converted = [
        tuple(row.values()) for row in evaluate(spark, convert_millis, values, "bigint")
    ]
    assert converted == [
        (ts, ts.date(), value * 1000) for ts, value in zip(timestamps, values)
    ]


def test_json_parses_only_when_entire_string_is_one_valid_value(spark):
    # The malformed inputs are synthetic.
    valid = ['{"a": 1}', " [1]\n", "null", '"text"']
    malformed = [
        '{"a": 1} x',
        "[1]]",
        "[1],[2]",
        "[1",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
        "",
        None,
    ]
    df = create_df(spark, "body string", zip(valid + malformed))
    parsed_df = variants.with_parsed_json(df, F.col("body"), "json").filter(
        "json IS NOT NULL"
    )
    assert [row.body for row in parsed_df.select("body").collect()] == valid


@pytest.mark.parametrize("name", ["a.b", "a b (c)", "a`b", 'it\'s "so"'])
def test_column_and_json_field_names_support_special_characters(spark, name):
    df = spark.range(1).select(F.lit("found").alias(name))
    nested = F.to_variant_object(F.create_map(F.lit(name), F.struct(named(name))))
    assert (
        df.select(variants.get_variant_field(nested, [name, name], "string")).first()[0]
        == "found"
    )
