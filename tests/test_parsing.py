import random
from contextlib import suppress

from pyspark.sql.functions import col

from emberline.operators.parsing import parse_lines, validate_lines
from emberline.sources.literals import from_records
from tests.helpers import INF, NAN, assert_rows, get_plan_text

# Synthetic input lines, most of them intentionally malformed.
VALID_LINES = {
    "a,1,2.0,ignored": ("a", 1, 2.0),
    ",+007,.5": ("", 7, 0.5),
    " a ,-9223372036854775808,\x00 7.\r\n": (" a ", -(2**63), 7.0),
    "a\nb,1,7.5e+1": ("a\nb", 1, 75.0),
    "a,1,-NaN": ("a", 1, NAN),
    "a,1,+Infinity,": ("a", 1, INF),
    "a,1,1E999": ("a", 1, INF),
    "a," + "0" * 50 + "1,1e-999": ("a", 1, 0.0),
}
INVALID_LINES = {
    None: "null_line",
    "": "short",
    "a,1": "short",
    "a,,2": "bad_ts",
    "a,1.0,2": "bad_ts",
    "a, 1,2": "bad_ts",
    "a,1\n,x": "bad_ts",
    "a,١,2": "bad_ts",
    "a,9223372036854775808,2": "bad_ts",
    "a,1,": "bad_temperature",
    "a,1,.": "bad_temperature",
    "a,1,inf": "bad_temperature",
    "a,1,2d": "bad_temperature",
    "a,1,0x1p3": "bad_temperature",
    "a,1,2\xa0": "bad_temperature",
    "a,1," + "9" * 200_000 + "x": "bad_temperature",
}


def lines_df(spark):
    return from_records(
        spark, [(line,) for line in [*VALID_LINES, *INVALID_LINES]], "line string"
    )


def test_validation_parses_valid_lines_and_classifies_errors(spark):
    expected = [(None, "ok", *fields) for fields in VALID_LINES.values()]
    expected += [
        (line, status, None, None, None) for line, status in INVALID_LINES.items()
    ]
    assert_rows(validate_lines(lines_df(spark)).drop("seq"), expected)


def test_parsing_drops_invalid_lines(spark):
    assert_rows(
        parse_lines(lines_df(spark)),
        [(seq, *row) for seq, row in enumerate(VALID_LINES.values())],
    )


def reference_parse_line(line):
    """Parse a line by the rules of `validate_lines`, using Python conversions instead of a regex."""
    sensor_id, ts, temperature = [*line.split(","), None, None][:3]
    if temperature is None:
        return "short", None, None, None
    digits = ts[1:] if ts[:1] in "+-" else ts
    if not (digits.isascii() and digits.isdigit() and -(2**63) <= int(ts) < 2**63):
        return "bad_ts", None, None, None
    temperature = temperature.strip("".join(map(chr, range(0x21))))
    with suppress(ValueError):
        if temperature.lstrip("+-") in ("NaN", "Infinity") or set(temperature) <= set(
            "0123456789+-.eE"
        ):
            return "ok", sensor_id, int(ts), float(temperature)
    return "bad_temperature", None, None, None


def test_validation_matches_reference_parser_on_random_lines(spark):
    rng = random.Random(8)
    tokens = [*"0179" * 4, *"+-..eE ,\t\ndfx_٣", "NaN", "Infinity", "92233720368547758"]

    def generate_field():
        return "".join(rng.choices(tokens, k=rng.randrange(1, 5)))

    random_lines = [
        f"{generate_field()},{generate_field()},{generate_field()}"
        for _ in range(20_000)
    ]
    validated_df = validate_lines(
        from_records(spark, [(line,) for line in random_lines], "line string")
    )
    expected = [
        (seq, *reference_parse_line(line)) for seq, line in enumerate(random_lines)
    ]
    assert_rows(validated_df.drop("line"), expected)


def test_downstream_filters_do_not_duplicate_regex_evaluation(spark):
    filtered_df = parse_lines(lines_df(spark)).filter(
        (col("ts") > 0) & (col("temperature") < 9)
    )
    assert get_plan_text(filtered_df).count("Infinity") == 1
