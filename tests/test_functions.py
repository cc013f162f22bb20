from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_format,
    explode,
    lit,
    split,
)

from cardtape.functions import amounts, cards, text, times
from cardtape.market import STATS
from cardtape.operators.calendars import daily_calendar, quarter_hour_calendar
from tests.support import at, collect_rows


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that evaluates a column function on each input string."""

    def evaluate(column_fn, inputs) -> list:
        df = spark.sql("SELECT 1").select(explode(lit(list(inputs))).alias("value"))
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_parse_amount_returns_exact_decimals(apply):
    cases = {
        "750": 750,
        "0": 0,
        "12k": 12_000,
        "16.1K": 16_100,
        "4.1M": 4_100_000,
        "007m": 7e6,
    }
    cases |= {
        "0.005": Decimal("0.01"),
        "0.00499999999999": 0,
        "999999999.999999999M": 10**15,
    }
    assert apply(amounts.parse_amount, cases) == list(cases.values())


def test_parse_amount_returns_null_for_invalid_input(apply):
    inputs = [
        None,
        "",
        "N/A",
        "1,200",
        " 5",
        "5\n",
        "5.",
        ".5",
        "-5",
        "1" * 10,
        "5KK",
        "1e3",
        "٥",
    ]
    assert apply(amounts.parse_amount, inputs) == [None] * len(inputs)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(r"[0-9]{1,9}(\.[0-9]{1,45})?[kKmM]?", fullmatch=True), min_size=20
    )
)
def test_parse_amount_rounds_half_up(apply, inputs):
    with localcontext(prec=80):
        exact_values = (
            Decimal(amount.upper().replace("K", "e3").replace("M", "e6"))
            for amount in inputs
        )
        expected = [
            value.quantize(Decimal("0.01"), ROUND_HALF_UP) for value in exact_values
        ]
    assert apply(amounts.parse_amount, inputs) == expected


def test_format_amount_rounds_half_even_and_preserves_non_numeric_text(apply):
    cases = {"1234.5": "1,234", "1235.5": "1,236", "1.25E7": "12,500,000", "-0.4": "0"}
    cases |= {"-1500": "-1,500", "n/a": "n/a", "NaN": "NaN", "1d": "1d", "": ""}
    assert apply(amounts.format_amount, cases) == list(cases.values())


def test_fractions_sort_exactly_beyond_double_precision(apply):
    large_int = 10**28
    fractions = [
        f"{large_int + 1}/{large_int}",
        f"{large_int}/{large_int - 1}",
        "1/3",
        f"{large_int}/{3 * large_int}",
        "7/2",
        "1/1",
    ]

    def build_sort_key(fraction):
        return amounts.fraction_sort_key(
            *(split(fraction, "/")[part] for part in (0, 1))
        )

    keys = dict(zip(fractions, apply(build_sort_key, fractions)))
    assert sorted(fractions, key=keys.get) == sorted(fractions, key=Fraction)
    assert len({tuple(key) for key in keys.values()}) == 5


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(apply):
    cases = {
        "\u00a0\n a \t b\u3000\r\n": "a \t b",
        " \u2028": "",
        "\u200bx": "\u200bx",
        None: None,
    }
    assert apply(text.strip, cases) == list(cases.values())


def test_first_word(apply):
    assert apply(text.first_word, ["\u00a086\u00a0card", "x2", " \n"]) == [
        "86",
        "x2",
        None,
    ]


def test_last_path_segment(apply):
    cases = {
        "/sbc/Players/": "Players",
        "/a//?b=c/d": "a",
        "/a#b/c": "a",
        "/a b": "a b",
    }
    cases |= {"/": "", "": "", "?a/b": ""}
    urls = [f"https://x.example{path}" for path in cases]
    assert apply(text.last_path_segment, urls) == list(cases.values())


def test_time_bucket_and_capture_phase_boundaries(apply):
    def format_bucket_and_phase(value):
        timestamp = value.cast("timestamp")
        bucket = times.floor_time(timestamp, timedelta(minutes=5))
        return concat_ws(
            "/", date_format(bucket, "HH:mm"), times.capture_phase(timestamp)
        )

    cases = {
        "2024-09-27 00:04:59.999999": "00:00/0",
        "2024-09-27 00:05:00": "00:05/1",
        "2024-09-27 00:29:59.999999": "00:25/2",
        "1969-12-31 23:49:59.5": "23:45/0",
    }
    assert apply(format_bucket_and_phase, cases) == list(cases.values())


def test_card_key_is_null_if_any_component_is_null(spark):
    rows = [
        ("ada-example", 80, 71, 82, 83, 64, 75, 84),
        ("ada", 80, None, 82, 83, 64, 75, 84),
    ]
    keys_df = spark.createDataFrame(rows, ["card_name", *STATS, "rating"]).select(
        cards.card_key()
    )
    assert collect_rows(keys_df) == [(None,), ("ada-example-80-71-82-83-64-75-84",)]


def test_daily_calendar(spark):
    days = collect_rows(daily_calendar(spark))
    assert (len(days), days[0][0], days[-1][0]) == (
        2557,
        date(2024, 1, 1),
        date(2030, 12, 31),
    )
    assert (date(2024, 12, 30), "Monday   ", 1, 365, False) in days
    assert (date(2027, 1, 1), "Friday   ", 53, 1, False) in days
    assert (date(2024, 9, 29), "Sunday   ", 39, 273, True) in days


def test_quarter_hour_calendar(spark):
    summary_df = quarter_hour_calendar(spark).agg(
        count("*"), F.min("timestamp"), F.max("timestamp")
    )
    assert collect_rows(summary_df) == [
        (245_472, at("2024-01-01"), at("2030-12-31 23:45"))
    ]
