from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from footfall.functions import numbers, text, times


def evaluate(spark, function, values):
    """Apply a column function to each value and return a mapping of input to result."""
    inputs = [
        times.timestamp_literal(v) if isinstance(v, datetime) else F.lit(v)
        for v in values
    ]
    results = (
        spark.range(1).select(F.array([function(value) for value in inputs])).toArrow()
    )
    return dict(zip(values, results[0][0].as_py(), strict=True))


def test_normalize_text_only_lowercases_ascii_and_trims_spaces(spark):
    cases = {
        " ЧАЙ Ads ": "ЧАЙ ads",
        "\tA  B\N{NO-BREAK SPACE}": "\ta  b\N{NO-BREAK SPACE}",
        "ÉCOLE": "École",
        " ": "",
    }
    assert evaluate(spark, text.normalize_text, cases) == cases
    assert evaluate(spark, text.normalize_text, cases.values()) == {
        v: v for v in cases.values()
    }


def test_extracts_host_from_url(spark):
    long_hostname = "a." * 20_000 + "example"
    # The credentials below are dummy test values.
    cases = {
        "https://WWW.Shop.example:8080/a b?c#d": "WWW.Shop.example",
        "shop.example/tea": "shop.example",
        "//guest:word@shop.example": "shop.example",
        "https://shop.example/write-to@news.example": "shop.example",
        "https://localhost/": "",
        "https://магазин.example/": "",
        " https://shop.example/": "",
        "https://shop.example\n": "",
        "": "",
        f"https://{long_hostname}/": long_hostname,
    }
    assert evaluate(spark, text.url_host, cases) == cases


def test_extracts_pages_and_detects_home_pages(spark):
    page_cases = {
        "https://a.example/x#y?z": "https://a.example/x",
        "?q": "",
        "/a\n/b?c": "/a\n/b",
    }
    assert evaluate(spark, text.page_of, page_cases) == page_cases
    home_page_cases = {
        "http://a": True,
        "https://a/": True,
        "https://a/\n": False,
        "https:///": False,
    }
    assert evaluate(spark, text.is_home_page, home_page_cases) == home_page_cases


def test_terms_are_deduplicated_and_unicode_lowercased(spark):
    cases = {"ЧАЙ\N{NO-BREAK SPACE}чай\tTea,\r\n": ["чай", "tea,"], " ": []}
    assert evaluate(spark, text.terms_of, cases) == cases


def test_rounding_is_half_even_on_scaled_double(spark):
    cases = {3.125: 3.12, 3.375: 3.38, 1.015: 1.01, 100.0: 100.0}
    assert evaluate(spark, numbers.round_even, cases) == cases


def test_safe_percent_returns_null_for_zero_denominator(spark):
    cases = {0: None, 3: 33.33, 32: 3.12}
    assert (
        evaluate(spark, lambda total: numbers.safe_percent(F.lit(1), total), cases)
        == cases
    )


def test_wraps_to_signed_byte_range(spark):
    cases = {261: 5, -300: -44, 127: 127, 128: -128, -1: -1}
    assert evaluate(spark, numbers.wrap_to_byte, cases) == cases


def test_event_day_uses_utc(spark):
    cases = {
        datetime(2024, 1, 31, 23, 59, 59, tzinfo=UTC): date(2024, 1, 31),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC): date(1969, 12, 31),
        datetime(2024, 2, 1): date(2024, 2, 1),
    }
    assert evaluate(spark, times.event_day, cases) == cases


def test_adding_years_preserves_time_of_day_and_clamps_leap_day(spark):
    cases = {
        datetime(2024, 2, 29, 23, 30, 0, 7, UTC): datetime(
            2027, 2, 28, 23, 30, 0, 7, UTC
        ),
        datetime(2024, 2, 28, 23, 30, tzinfo=UTC): datetime(
            2027, 2, 28, 23, 30, tzinfo=UTC
        ),
        datetime(2021, 3, 1, tzinfo=UTC): datetime(2024, 3, 1, tzinfo=UTC),
    }
    assert evaluate(spark, lambda ts: times.shift_time(ts, years=3), cases) == cases
