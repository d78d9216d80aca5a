"""Tests for column expressions. The malformed timestamps and response bodies are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct

from tests.awkward import MALFORMED_BODIES, INVALID_TIMESTAMPS
from tests.rows import frame
from tunetrail.functions import text, times, tracks
from tunetrail.functions.bodies import parse_json_object
from tunetrail.schemas import RECORDING_BODY


def evaluate_expression(spark, data_type, values, expression):
    """Apply a column expression to the given values and return the results as a list."""
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(expression(col("value"))).toArrow().column(0).to_pylist()


TIMEZONES = st.integers(-18 * 60, 18 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


@given(
    st.lists(
        st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1), timezones=TIMEZONES),
        min_size=30,
    )
)
def test_valid_timestamps_parse_to_utc_and_local_fields(spark, timestamps):
    def extract_fields(raw_col):
        instant = times.instant_of(raw_col)
        hour = times.extract_local_hour(raw_col)
        weekday = times.day_of_week(times.extract_local_date(raw_col))
        return struct(
            instant, times.to_utc_ntz(instant), times.utc_date(instant), hour, weekday
        )

    results = evaluate_expression(
        spark, "string", [ts.isoformat() for ts in timestamps], extract_fields
    )
    for ts, result in zip(timestamps, results):
        utc, weekday = ts.astimezone(timezone.utc), ts.isoweekday() % 7
        assert list(result.values()) == [
            utc,
            utc.replace(tzinfo=None),
            utc.date(),
            ts.hour,
            weekday,
        ]


def test_invalid_timestamps_parse_to_null(spark):
    values = [
        *INVALID_TIMESTAMPS,
        None,
        "2024-03-30T10:00:00+01:60",
        "2024-13-01T10:00:00Z",
        "2024-3-30T10:00:00Z",
    ]
    assert evaluate_expression(spark, "string", values, times.instant_of) == [
        None
    ] * len(values)


def test_weeks_start_on_monday_and_months_on_the_first_in_utc(spark):
    values = [
        "2024-03-31T23:59:59.999999Z",
        "2024-04-01T01:00:00+02:00",
        "2024-04-01T00:00:00Z",
    ]
    instants = map(datetime.fromisoformat, values)
    starts = evaluate_expression(
        spark,
        "timestamp",
        instants,
        lambda ts: array(times.utc_week(ts), times.utc_month(ts)),
    )
    assert starts == [[date(2024, 3, 25), date(2024, 3, 1)]] * 2 + [
        [date(2024, 4, 1), date(2024, 4, 1)]
    ]


def test_shifted_hours_wrap_at_midnight(spark):
    assert evaluate_expression(
        spark, "int", [0, 21, 22, 23], lambda hour: times.shift_hour(hour, 2)
    ) == [2, 23, 0, 1]
    assert evaluate_expression(
        spark, "int", [0, 5], lambda hour: times.shift_hour(hour, -5)
    ) == [19, 0]


def test_naive_run_time_is_treated_as_utc():
    noon = datetime(2024, 4, 15, 12, tzinfo=timezone.utc)
    assert times.as_utc(datetime(2024, 4, 15, 12)) == noon
    assert (
        times.as_utc(
            datetime(2024, 4, 15, 14, tzinfo=timezone(timedelta(hours=2)))
        ).hour
        == 12
    )


def test_durations_round_half_to_even(spark):
    milliseconds = [None, 499, 500, 1500, 180_500, 181_500, 200_501, 2**31 - 1]
    assert evaluate_expression(spark, "long", milliseconds, tracks.whole_seconds) == [
        0,
        0,
        0,
        2,
        180,
        182,
        201,
        2_147_484,
    ]


def test_first_artist_is_primary_and_featured_names_are_concatenated(spark):
    arrays = [
        None,
        [],
        [None, {"name": "B"}],
        [{"name": "A"}, {"name": ""}, {"name": None}, None, {"name": "C, D"}],
    ]
    data_type = "array<struct<name: string>>"
    assert evaluate_expression(
        spark, data_type, arrays, lambda artists: tracks.primary_artist(artists, "name")
    ) == ["", "", None, "A"]
    assert evaluate_expression(spark, data_type, arrays, tracks.featured_artists) == [
        "",
        "",
        "B",
        ", C, D",
    ]


def test_genre_tokens_are_normalized_only_when_cleaned(spark):
    values = ["pop,  rock ,jazz,", " pop, pop ,"]
    assert evaluate_expression(spark, "string", values, text.genre_tokens) == [
        ["pop", "rock ", "jazz", ""],
        [" pop", "pop ", ""],
    ]
    assert evaluate_expression(spark, "string", values, text.clean_genre_tokens) == [
        ["pop", "rock", "jazz"],
        ["pop"],
    ]


def test_release_decades(spark):
    dates = [
        "1999",
        "1990-13",
        "2001-02-03",
        "0000",
        "2001-2-3",
        "1999\n",
        "\u0661\u0669\u0669\u0669",
        "",
        None,
    ]
    assert (
        evaluate_expression(spark, "string", dates, text.release_decade)
        == ["1990s", "1990s", "2000s"] + ["unknown"] * 6
    )


def test_only_well_formed_json_objects_are_parsed(spark):
    valid = ["{}", ' {"recordings":\n[{"id": "m"}]}\n', '{"a": 1, "a": 2}']
    valid += ['{"recordings": 5}', '{"end_of_body": "x"}']
    invalid = [
        *MALFORMED_BODIES,
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "x\ny"}',
        '{},{"end_of_body": 1}]',
    ]
    parsed = evaluate_expression(
        spark,
        "string",
        valid + invalid,
        lambda body: parse_json_object(body, RECORDING_BODY),
    )
    assert [document is not None for document in parsed] == [True] * len(valid) + [
        False
    ] * len(invalid)
    assert parsed[1]["recordings"] == [{"id": "m"}]
