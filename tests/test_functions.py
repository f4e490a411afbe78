"""Test column expressions against known cases and plain Python equivalents."""

import hashlib
import re
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import dates, money, numbers, privacy, text

few_large_examples = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def evaluate(spark, expression, values, schema="value string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(spark, expression, cases, schema="value string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, schema))) == cases


def test_title_case_capitalizes_after_any_non_letter(spark):
    cases = {
        "UPI": "Upi",
        "t-shirt": "T-Shirt",
        "o'neil": "O'Neil",
        "4k": "4K",
        "net_banking": "Net_Banking",
        "\xa0CRÊPE  maker-éco ": "Crêpe  Maker-Éco",
        "": "",
        None: None,
    }
    assert_expression_results(spark, text.title_text("value"), cases)


@few_large_examples
@given(
    st.lists(
        st.text(
            "abXYéÑ4-_' \t\n\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}", max_size=12
        ),
        min_size=60,
    )
)
def test_strip_and_case_conversion_match_python(spark, values):
    normalized = F.struct(
        text.strip_text("value"), text.lower_text("value"), text.title_text("value")
    )
    expected = [
        (value.strip(), value.strip().lower(), value.strip().title())
        for value in values
    ]
    assert list(map(tuple, evaluate(spark, normalized, values))) == expected


def test_equals_normalized_ignores_only_case_and_padding(spark):
    cases = {
        "failed": True,
        " FAILED\t": True,
        "unfailed": False,
        "fai led": False,
        "": False,
        None: False,
    }
    assert_expression_results(spark, text.equals_normalized("value", "failed"), cases)


def test_map_keywords_uses_first_rule_with_substring_match(spark):
    rules = [("Laptop", "Laptop"), ("phone", "Phone"), ("a.c", "Literal")]
    cases = {
        "HEADPHONES": "Phone",
        "phone for laptop": "Laptop",
        "Lap Top": None,
        "abc": None,
        None: None,
    }
    assert_expression_results(spark, text.map_keywords("value", rules), cases)


def test_text_to_number_parses_only_decimal_strings(spark):
    valid_cases = {" 12\xa0": 12.0, "+.5": 0.5, "5.": 5.0, "-1E2": -100.0}
    invalid_cases = dict.fromkeys(
        ["1,299", "5f", "1d", "0x10", "NaN", "Infinity", "1 2", ".", "", None]
    )
    assert_expression_results(
        spark, numbers.text_to_number("value"), valid_cases | invalid_cases
    )


def test_numeric_keys_normalize_to_plain_decimal_strings(spark):
    cases = {
        101.0: "101",
        9876543210.0: "9876543210",
        12345678.25: "12345678.25",
        -0.0: "0",
        1.5e-7: "0.00000015",
    }
    cases |= {1e22: "1" + "0" * 22, nan: None, inf: None, None: None}
    assert_expression_results(
        spark, numbers.normalize_key("value"), cases, "value double"
    )


@pytest.mark.parametrize("mode", [ROUND_HALF_EVEN, ROUND_HALF_UP])
def test_division_to_hundredths_is_exact(spark, mode):
    near_half = (Decimal("5000000000.000001"), 10**12)
    pairs = [
        (Decimal(cents) / 100, count)
        for cents in range(-30, 31)
        for count in (1, 2, 3, 4, 8)
    ] + [near_half]
    quotient = numbers.divide_to_hundredths("a", "b", half_even=mode == ROUND_HALF_EVEN)
    expected = [
        (amount / count).quantize(Decimal("0.01"), mode) for amount, count in pairs
    ]
    assert evaluate(
        spark, quotient, [*pairs, (Decimal(1), 0)], "a decimal(28,6), b bigint"
    ) == [*expected, None]


def test_parses_mixed_date_formats(spark):
    equivalent_dates = "02-19-2026|2026-2-19|2026-02-19T7:5:9|20260219|2/19/2026|19-02-2026|fEB 19, 2026|19 Feb 2026|46072"
    invalid_dates = "02-30-2026|45997.5|45997d|0|2958466|2026-02-19 24:00:00|1/2-2026|01-01-0000|Foo 1, 2026|junk|"
    cases = {
        **dict.fromkeys(equivalent_dates.split("|"), date(2026, 2, 19)),
        **dict.fromkeys([*invalid_dates.split("|"), None]),
        "1": date(1899, 12, 31),
        "2026": date(1905, 7, 18),
        "\t45997.0 ": date(2025, 12, 6),
        "2958465": date(9999, 12, 31),
        "2-9-2026": date(2026, 2, 9),
    }
    assert_expression_results(spark, dates.parse_mixed_date("value"), cases)


def test_parses_sheet_dates_as_day_first(spark):
    cases = {
        "2-9-2026": date(2026, 9, 2),
        "2026-9-2": date(2026, 9, 2),
        "2/19/2026": None,
        "45997": None,
    }
    assert_expression_results(spark, dates.parse_dayfirst_date("value"), cases)


def test_parses_custom_date_formats(spark):
    assert_expression_results(
        spark,
        dates.parse_text_date("value", ["d.M.yyyy"]),
        {"2.9.2026": date(2026, 9, 2), "2x9x2026": None},
    )


def test_revenue_scales_to_cents_and_rounds_half_even(spark):
    cases = {
        (0.125, 1.0, 0.0): Decimal("0.12"),
        (1.015, 1.0, None): Decimal("1.01"),
        (2.675, 1.0, nan): Decimal("2.68"),
        (100.0, 2.0, 10.0): Decimal("-1800.00"),
        (None, 2.0, 0.0): Decimal("0.00"),
        (1e17, 1.0, 0.0): None,
        (inf, 1.0, 1.0): None,
    }
    assert_expression_results(
        spark, money.line_revenue("p", "q", "d"), cases, "p double, q double, d double"
    )


def test_rupees_are_grouped_in_lakhs_and_crores(spark):
    cases = {
        0.0: "Rs.0.00",
        999.999: "Rs.1,000.00",
        12345678.9: "Rs.1,23,45,678.90",
        -1e5: "-Rs.1,00,000.00",
    }
    assert_expression_results(
        spark, money.format_rupees("value"), cases | {None: None}, "value double"
    )


def test_contact_details_are_masked(spark):
    # The email address and phone numbers are synthetic.
    emails = {" A@Example.test": "a@example.test", None: "<null>", " ": ""}
    digests = {
        raw: hashlib.sha256(normalized.encode()).hexdigest()
        for raw, normalized in emails.items()
    }
    assert_expression_results(spark, privacy.hash_email("value"), digests)
    phones = {
        "+1 555-010-3210": "XXXXXX3210",
        "12345": "XXXXXX2345",
        "१२३४५": "XXXXXX२३४५",
        "1234": "XXXXXX",
    }
    assert_expression_results(
        spark, privacy.mask_phone("value"), phones | {None: "XXXXXX"}
    )


def test_fingerprints_distinguish_rows_with_identical_concatenation(spark):
    values = [None, "", "|", "a", "a|", "|a", "-1", "1|a"]
    rows = [(left, right) for left in values for right in values]
    fingerprint = F.hex(privacy.row_fingerprint({"a": "string", "b": "string"}))
    digests = evaluate(spark, fingerprint, rows, "a string, b string")
    assert len(set(digests)) == len(rows) and all(
        re.fullmatch("[0-9A-F]{64}", digest) for digest in digests
    )
