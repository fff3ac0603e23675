import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, when

from emberline.functions.measures import count, max_measure, min_measure, sum_measure
from emberline.operators import ordering
from emberline.operators.ordering import Ordering
from emberline.operators.segments import SEGMENT, find_hot_keys
from emberline.sources.literals import from_records, create_empty_df
from tests.helpers import assert_rows, group_by_key, get_plan_text

BY_KEY = Ordering(["key"], ["seq"])


def reduce_non_null(agg_func, values):
    non_null_values = [value for value in values if value is not None]
    return agg_func(non_null_values) if non_null_values else None


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_matches_row_by_row_reference(spark, either_plan, keys):
    rng = random.Random(2)
    records = [
        (
            rng.choice(["hot"] * 6 + [None] * 3 + [f"cold{n}"]),
            rng.choice([None, *range(-9, 9)]),
        )
        for n in range(150)
    ]
    result_df = Ordering(keys, ["seq"]).scan(
        from_records(spark, records, "key string, value bigint"),
        n=ordering.cumulative(count()),
        best_before=ordering.cumulative_exclusive(max_measure("value")),
        rest=ordering.reverse_cumulative(sum_measure("value")),
        least=ordering.overall(min_measure("value")),
        size=ordering.overall(count()),
        back=ordering.lag_field("value", 2),
        ahead=ordering.lead_field("value", 5),
        recent=ordering.trailing(collect_list("seq"), 8),
    )
    expected = []
    indexed_rows = [
        (key if keys else "all", seq, key, v) for seq, (key, v) in enumerate(records)
    ]
    for rows in group_by_key(indexed_rows).values():
        values = [row[-1] for row in rows]
        for i, (_, *row) in enumerate(rows):
            aggregates = (
                reduce_non_null(max, values[:i]),
                reduce_non_null(sum, values[i:]),
                reduce_non_null(min, values),
            )
            lag_value = ([None] * 2 + values)[i]
            lead_value = (values + [None] * 5)[i + 5]
            trailing_seqs = [
                window_row[1] for window_row in rows[max(0, i - 7) : i + 1]
            ]
            expected.append(
                (
                    *row,
                    i + 1,
                    *aggregates,
                    len(rows),
                    lag_value,
                    lead_value,
                    trailing_seqs,
                )
            )
    assert_rows(result_df, expected)


def test_sort_keys_support_mixed_types_and_nulls(spark, tiny_segments):
    records = [(name, float(n)) for name in (None, "", "a", "é") for n in range(10)]
    df = from_records(spark, records, "name string, x double")
    result_df = Ordering([], ["name", "x"]).scan(df, n=ordering.cumulative(count()))
    assert_rows(result_df.select("seq", "n"), [(seq, seq + 1) for seq in range(40)])


def skewed(spark):
    """Return a DataFrame in which one hot key has a third of the rows.

    Most of those rows share a timestamp. A few rows have much larger sequence numbers.
    """
    row_id = col("id")
    return spark.range(600_000).select(
        when(row_id % 3 == 0, -1).otherwise(row_id % 5_000).alias("key"),
        when(row_id % 10 > 0, 7).otherwise(row_id).alias("time"),
        when(row_id % 1_000 == 0, row_id + 2**62).otherwise(row_id).alias("seq"),
    )


@pytest.mark.parametrize("order", [["seq"], ["time", "seq"]])
def test_segmentation_limits_group_size_on_skewed_data(spark, order):
    df = skewed(spark)
    sizes_df = (
        Ordering(["key"], order).segments(df).assign(df).groupBy("key", SEGMENT).count()
    )
    max_size, cold_group_count = sizes_df.agg(
        F.max("count"), count_if(col("key") >= 0)
    ).first()
    assert max_size < 40_000
    assert cold_group_count == 5_000


def test_find_hot_keys_matches_only_skewed_key(spark):
    df = skewed(spark)
    assert_rows(df.filter(find_hot_keys(df, ["key"])).select("key").distinct(), [(-1,)])
    assert find_hot_keys(df, ["seq"]) is None


@pytest.mark.parametrize("keys", [["key"], []])
def test_segmented_scan_uses_only_hash_joins_and_no_python_udfs(spark, keys):
    fields = {"n": ordering.cumulative(count()), "back": ordering.lag_field("time")}
    plan = get_plan_text(Ordering(keys, ["seq"]).scan(skewed(spark), **fields))
    assert SEGMENT in plan and "WindowGroupLimit" in plan
    for disallowed_operator in (
        "Python",
        "Arrow",
        "NestedLoop",
        "Cartesian",
        "SortMergeJoin",
    ):
        assert disallowed_operator not in plan


def test_scan_without_hot_keys_uses_one_shuffle_and_no_joins(spark):
    df = from_records(spark, [("a",), ("b",)], "key string")
    plan = get_plan_text(BY_KEY.scan(df, n=ordering.cumulative(count())))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_scan_of_empty_input_returns_no_rows(spark):
    empty_df = create_empty_df(spark, "seq bigint, key string")
    assert BY_KEY.scan(empty_df, n=ordering.cumulative(count())).isEmpty()


def test_scan_rejects_column_name_collision(spark):
    with pytest.raises(ValueError, match="seq"):
        BY_KEY.scan(
            create_empty_df(spark, "seq bigint, key string"),
            seq=ordering.cumulative(count()),
        )
