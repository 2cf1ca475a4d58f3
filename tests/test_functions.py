"""Tests for column expressions, using explicit cases and fuzzing against Python references."""

import re
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from nightledger.functions import dates, money, numbers, paths, text
from tests.helpers import day, make_df

WHITESPACE = " \t\n\xa0\u2003"


@pytest.fixture
def check(spark):
    """Assert that a function of one string column maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases):
        input_df = make_df(spark, [(cell,) for cell in cases], {"cell": "string"})
        assert dict(input_df.select("cell", column_fn(col("cell"))).collect()) == cases

    return assert_cases


def generate_numeric_strings() -> set[str]:
    """Generate random valid and malformed numeric strings."""
    rng = Random(1)
    tokens = [
        *"0123456789" * 2,
        "999999",
        "0000",
        *"..,,$$+-eEd%٣\0",
        *WHITESPACE,
        "NaN",
    ]
    fuzzed_strings = {
        "".join(rng.choices(tokens, k=rng.randint(0, 7))) for _ in range(6000)
    }
    amounts = (
        Decimal(rng.randrange(10 ** rng.randint(1, 20))) / 100 for _ in range(2000)
    )
    return {
        cell for cell in fuzzed_strings if not re.search(r"[eE][-+,\d]{7}", cell)
    } | {f"${amount:,.2f}" for amount in amounts}


def parse_number_reference(cell: str) -> Decimal | None:
    cleaned = cell.replace(",", "").strip(WHITESPACE)
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned, re.ASCII
    )
    return Decimal(cleaned) if is_number else None


def parse_amount_reference(cell: str) -> Decimal | None:
    number = parse_number_reference(cell.strip(WHITESPACE).lstrip("$"))
    if number is None or number.copy_abs() >= Decimal("9999999999999999.995"):
        return None
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_parse_price(check):
    amounts = {
        "$1,250.00": 1250,
        " $ 80 ": 80,
        "$$5": 5,
        "$-5": -5,
        "1e3": 1000,
        "$,.00": 0,
    }
    rounded = {
        "$0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "1e-999999999": 0,
        "0e99": 0,
    }
    malformed = [
        None,
        "",
        "$",
        "-$5",
        "€5",
        "NaN",
        "Infinity",
        "5d",
        ",$5",
        "1e16",
        "1e999999999",
    ]
    check(money.parse_price, amounts | rounded | dict.fromkeys(malformed))


def test_price_parsing_matches_decimal_reference(check):
    amounts = {
        cell: parse_amount_reference(cell) for cell in generate_numeric_strings()
    }
    check(money.parse_price, amounts)
    check(lambda cell: money.cents_to_decimal(money.price_cents(cell)), amounts)


def test_parse_number_matches_decimal_reference(check):
    values = {cell: parse_number_reference(cell) for cell in generate_numeric_strings()}
    check(
        numbers.parse_number,
        {cell: n if n is None else float(n) for cell, n in values.items()},
    )


@pytest.mark.parametrize(("data_type", "bits"), [("int", 31), ("bigint", 63)])
def test_parse_whole_number_matches_decimal_reference(check, data_type, bits):
    def parse_integer_reference(cell):
        number = parse_number_reference(cell)
        in_range = number is not None and -(2**bits) <= number < 2**bits
        return (
            int(number) if in_range and number == number.to_integral_value() else None
        )

    bounds = [sign * 2**bits - offset for sign in (1, -1) for offset in (0, 1)]
    edge_cases = {
        f"{bound}{suffix}"
        for bound in bounds
        for suffix in ("", ".0", "." + "0" * 30 + "1")
    }
    cases = {
        cell: parse_integer_reference(cell)
        for cell in generate_numeric_strings() | edge_cases
    }
    check(lambda cell: numbers.parse_whole_number(cell, data_type), cases)


def test_parse_percent_scales_only_text_columns(check):
    text_cases = {
        "85%": 0.85,
        "%50%": 0.5,
        "95": 0.95,
        "95% ": None,
        "N/A": None,
        None: None,
    }
    check(lambda cell: numbers.parse_percent(cell, lit(True)), text_cases)
    numeric_cases = {"95": 95, "4.8": 4.8, "nan": None}
    check(lambda cell: numbers.parse_percent(cell, lit(False)), numeric_cases)


def test_parse_iso_date(check):
    valid = {"2024-02-29": day("2024-02-29"), "1999-12-31": day("1999-12-31")}
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        " 2024-02-29",
        "2024-02-29\n",
        "0000-01-01",
        None,
    ]
    check(dates.parse_iso_date, valid | dict.fromkeys(invalid))


def test_parse_long_date(check):
    valid = dict.fromkeys(
        ["05 March, 2020", "5 march, 2020", "5 MARCH, 2020"], day("2020-03-05")
    )
    invalid = [
        "5 Mar, 2020",
        "30 February, 2020",
        "0 May, 2020",
        "5 March 2020",
        "5 March, 2020 ",
    ]
    check(
        dates.parse_long_date,
        valid | dict.fromkeys([*invalid, "29 February, 1500", "N/A", None]),
    )


def test_month_arithmetic(check):
    check(
        dates.month_label, {"2020-03-05": "2020-3", "2020-12-31": "2020-12", None: None}
    )
    check(dates.next_month, {"2020-12-01": day("2021-01")})
    gaps = {"2021-02-01": 2, "2020-12-31": 0, "2020-11-01": -1}
    check(lambda end_date: dates.month_gap(lit(day("2020-11")), end_date), gaps)


def test_link_month_extracts_rightmost_match(check):
    months = {"http://h/2019-01/x/2020-03-15/c": "2020-03", "12345-678": "2345-67"}
    check(
        paths.link_month,
        months | {"2020-01\n2021-99": "2021-99", "http://h/none": None},
    )


def test_is_snapshot_path(check):
    invalid_paths = [
        "2024-01-calendar.csv.gz",
        "a/b/2024-01-calendar.csv.gz",
        "a/2024-13-calendar.csv.gz",
        "a/0000-01-calendar.csv.gz",
        "a/2024-01-Calendar.csv.gz",
        "a/2024-01-calendar.csv.gz.part",
    ]
    check(
        paths.is_snapshot_path,
        {"a b/0001-12-x.csv.gz": True} | dict.fromkeys(invalid_paths, False),
    )


def test_catalog_destination_trims_file_name(check):
    cases = {"\xa0 a b.gz\n": "c/2020-03-a b.gz", " \u2003": None, None: None}
    check(
        lambda name: paths.catalog_destination(lit("c"), lit(day("2020-03-20")), name),
        cases,
    )


def test_city_file_name_encoding_is_unique_and_reversible(check):
    rng = Random(2)
    tokens = [*"%%/:._-a é\n", "25", "2F", "5F", "--"]
    cities = {"".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(3000)}
    check(paths.city_to_name, {city: paths.city_to_name_str(city) for city in cities})
    check(paths.name_to_city, {paths.city_to_name_str(city): city for city in cities})
    assert len({paths.city_to_name_str(city) for city in cities}) == len(cities)
    assert paths.city_to_name_str("são a+b 100%") == "são a+b 100%"


def test_is_in_values_handles_special_characters(check):
    special_values = ["it's", "a\\", "${spark.master}", "é"]
    cases = dict.fromkeys(special_values, True) | {"a": False, None: None}
    check(lambda _: text.is_in_values("cell", [*special_values, None], "string"), cases)


def test_snapshot_name_is_null_for_invalid_month(check):
    def format_name(month):
        return paths.format_snapshot_name(lit(2024), month.cast("int"), lit("calendar"))

    check(format_name, {"12": "2024-12-calendar", "13": None, "0": None, None: None})
