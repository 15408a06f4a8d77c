"""Tests for numeric parsing and label formatting. The malformed values are synthetic."""

import random
import re
from decimal import Decimal

from martwright.functions import (
    full_name,
    item_number,
    key_block,
    key_number,
    quantity,
    quarter_label,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.extracts import MALFORMED_KEYS, UNPARSEABLE_QUANTITIES

PADDING = "".join(map(chr, [*range(0x21), 0x7F]))


def read(frame, parse_fn, values, data_type="string") -> dict:
    return dict(
        frame([(value,) for value in values], f"text {data_type}")
        .select("text", parse_fn("text"))
        .collect()
    )


def test_key_number_parses_padding_signs_and_leading_zeros(frame):
    expected = {
        "7": 7,
        " 7": 7,
        "+7": 7,
        "007": 7,
        "\t7\r\n": 7,
        "\x007\x7f": 7,
        "-0": 0,
        "0" * 40 + "7": 7,
    }
    assert read(frame, key_number, expected) == expected


def test_key_number_returns_null_on_int32_overflow(frame):
    expected = {
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483648": None,
        "-2147483649": None,
    }
    assert read(frame, key_number, expected) == expected


def test_key_number_returns_null_for_malformed_keys(frame):
    assert set(read(frame, key_number, [None, *MALFORMED_KEYS]).values()) == {None}


def test_parsers_accept_numeric_columns(frame):
    assert read(frame, key_number, [7, -3, 2**40], "bigint") == {
        7: 7,
        -3: -3,
        2**40: None,
    }
    assert read(frame, quantity, [2.5, 1e21], "double") == {2.5: 2.5, 1e21: 1e21}


def test_key_number_truncates_fractional_numeric_keys(frame):
    expected = {
        7.0: 7,
        12.7: 12,
        -3.9: -3,
        2e7: 20_000_000,
        3e9: None,
        float("inf"): None,
        None: None,
    }
    assert read(frame, key_number, expected, "double") == expected
    assert read(frame, key_number, [Decimal("7.00")], "decimal(38, 10)") == {7: 7}


def test_numeric_columns_are_not_cast_to_string(spark):
    plan = get_physical_plan(
        spark.range(3).select(
            key_number("id").alias("key"), quantity("id").alias("quantity")
        )
    )
    assert "string" not in plan and "typeof" not in plan


def test_quantity_parses_decimal_and_scientific_notation(frame):
    expected = {
        "12": 12.0,
        "12.500": 12.5,
        " +3.0 ": 3.0,
        "1.2E+02": 120.0,
        "-.5": -0.5,
        "5.": 5.0,
        "\x7f4\n": 4.0,
    }
    assert read(frame, quantity, expected) == expected


def test_quantity_returns_null_for_unparseable_values(frame):
    values = [*UNPARSEABLE_QUANTITIES, "NaN", "Infinity", "12d", "0x10", "1\x7f2"]
    assert set(read(frame, quantity, values).values()) == {None}


def test_parsers_match_python_reference_on_random_strings(frame):
    rng = random.Random(1)
    values = {
        "".join(rng.choices("0123456789" * 2 + "+-.e \t\x7f ９", k=rng.randrange(12)))
        for _ in range(5000)
    }

    def parse_key(text: str) -> int | None:
        text = text.strip(PADDING)
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
            else None
        )

    def parse_quantity(text: str) -> float | None:
        try:
            return float(text.strip(PADDING).encode("ascii"))
        except ValueError:
            return None

    assert read(frame, key_number, values) == {text: parse_key(text) for text in values}
    assert read(frame, quantity, values) == {
        text: parse_quantity(text) for text in values
    }


def test_key_block_maps_every_key_to_one_of_4096_blocks(frame):
    expected = {
        None: 0,
        0: 0,
        2**20 - 1: 0,
        2**20: 1,
        -1: -1,
        2**31 - 1: 2047,
        -(2**31): -2048,
    }
    assert read(frame, key_block, expected, "int") == expected


def test_labels_propagate_nulls_and_allow_empty_strings(frame):
    df = frame(
        [("A", "B", 1), ("A", "", 4), ("A", None, None), (None, "B", None)],
        "a string, b string, n int",
    )
    labels = df.select(
        item_number("a", "b"), full_name("a", "b"), quarter_label("n")
    ).collect()
    assert_same_rows(
        labels,
        [
            ("A-B", "A B", "Q1"),
            ("A-", "A ", "Q4"),
            (None, None, None),
            (None, None, None),
        ],
    )
