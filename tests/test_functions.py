import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, unix_millis

from emberline.functions import numbers, text, times
from emberline.sources.literals import from_records, from_values
from tests.helpers import INF, NAN


def evaluate(spark, expression, values, data_type):
    rows = (
        from_values(spark, values, data_type)
        .orderBy("seq")
        .select(expression)
        .collect()
    )
    return [row[0] for row in rows]


@pytest.mark.parametrize("separator", [",", " ", "|", "."])
def test_split_line_drops_only_trailing_empty_tokens(spark, separator):
    cases = {
        "a,,b,,": ["a", "", "b"],
        ",a": ["", "a"],
        "": [""],
        ",,": None,
        "a\t": ["a\t"],
    }
    lines = [line.replace(",", separator) for line in cases] + [None]
    actual = evaluate(spark, text.split_line("value", separator), lines, "string")
    assert actual == [*cases.values(), None]


def test_utf16_length_counts_astral_characters_twice(spark):
    actual = evaluate(
        spark, text.utf16_length("value"), ["", "é温", "a\U0001f600", None], "string"
    )
    assert actual == [0, 2, 3, None]


def test_formats_readings_tuples_and_labels(spark):
    reading_df = from_records(
        spark, [("o'k", 1, 1.0)], "id string, ts bigint, temperature double"
    )
    formatted_df = reading_df.select(
        text.format_reading(),
        text.format_tuple("id", lit(None), "ts"),
        text.prefix_with_label(lit("x"), "ts"),
    )
    assert tuple(formatted_df.first()) == (
        "SensorReading{id='o'k', timestamp=1, temperature=1.0}",
        "(o'k,null,1)",
        "x> 1",
    )


def test_format_double_switches_to_scientific_notation(spark):
    cases = [
        (30.0, "30.0"),
        (-0.0, "-0.0"),
        (0.001, "0.001"),
        (5e-4, "5.0E-4"),
        (9999999.0, "9999999.0"),
        (1e7, "1.0E7"),
        (2e23, "2.0E23"),
        (5e-324, "5.0E-324"),
        (-1e-322, "-1.0E-322"),
        (NAN, "NaN"),
        (-INF, "-Infinity"),
        (None, None),
    ]
    values, expected = zip(*cases)
    assert evaluate(spark, numbers.format_double("value"), values, "double") == list(
        expected
    )


def test_format_double_digits_match_python_repr(spark):
    rng = random.Random(1)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)]
    values += [
        float(f"{rng.randrange(1, 999)}e{rng.randrange(-300, 300)}")
        for _ in range(2000)
    ]
    values = [value for value in values if abs(value) < INF]
    actual = evaluate(spark, numbers.format_double("value"), values, "double")
    assert [Decimal(formatted) for formatted in actual] == [
        Decimal(repr(value)) for value in values
    ]


def test_numeric_predicates_return_false_for_nan(spark):
    predicates = array(
        numbers.is_finite("value"),
        numbers.exceeds("value", 30),
        numbers.differs_by("value", lit(40.0), 10),
    )
    assert evaluate(spark, predicates, [30.0, 30.5, INF, NAN], "double") == [
        [True, False, True],
        [True, True, False],
        [False, True, True],
        [False, False, False],
    ]


def test_windows_are_half_open_before_and_after_epoch(spark):
    window_ends = evaluate(
        spark, times.window_end("value", 15), [-16, -15, -1, 0, 14, 15], "bigint"
    )
    assert window_ends == [-15, 0, 0, 15, 15, 30]


def test_event_time_infers_epoch_unit_from_magnitude(spark):
    unit_and_millis = F.struct(
        times.epoch_unit("value"), unix_millis(times.event_time("value"))
    )
    actual = evaluate(
        spark, unit_and_millis, [-1, 0, 10**10 - 1, 10**10, 10**13, None], "bigint"
    )
    assert list(map(tuple, actual)) == [
        ("invalid", None),
        ("s", 0),
        ("s", (10**10 - 1) * 1000),
        ("ms", 10**10),
        ("invalid", None),
        ("invalid", None),
    ]
