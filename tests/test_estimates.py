"""Check approximate queries against brute-force results, within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from emberline.operators import forecast
from emberline.operators.sketches import (
    approx_distinct_per_window,
    find_frequent_items,
    approx_quantiles,
)
from emberline.operators.statistics import (
    compute_medians,
    compute_percentiles,
    compute_stable_thresholds,
)
from emberline.plans import estimates
from emberline.plans.inputs import load_readings, readings_sql
from emberline.plans.text import WORD_COUNT_SQL
from emberline.sensors import BY_ARRIVAL
from emberline.sources.literals import from_records, from_values
from tests.helpers import (
    assert_rows,
    assert_same_rows,
    assert_same_table,
    connect_duckdb,
)

TEMPERATURES_SQL = (
    f"SELECT id, list(temperature) FROM {readings_sql(finite=True)} GROUP BY id"
)


def test_active_sensor_counts_are_within_five_percent(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        f"""
        SELECT (size, ts // size * size + size), (count(*), count(DISTINCT id))
        FROM (SELECT *, unnest([60, 3600]) AS size FROM {readings_sql(timed=True)}) GROUP BY 1"""
    )
    exact_counts = dict(exact_counts.fetchall())
    actual = estimates.approx_active_sensors(spark, data_dir).collect()
    assert len(actual) == len(exact_counts)
    for window_size, window_end, n, sensor_count in actual:
        exact_n, exact_sensor_count = exact_counts[window_size, window_end]
        assert n == exact_n and sensor_count >= 1
        assert abs(sensor_count - exact_sensor_count) <= max(
            2, 0.05 * exact_sensor_count
        )


def test_distinct_counts_are_accurate_at_high_cardinality(spark):
    df = spark.range(400_000).select("id", (col("id") % 40).alias("time"))
    for row in approx_distinct_per_window(df, "id", "time", [2, 40]).collect():
        assert row.distinct == pytest.approx(row.n, rel=0.05)


def assert_quantiles_accurate(actual, groups):
    assert len(actual) == len(groups)
    for key, n, *quantiles in actual:
        values = sorted(groups[key])
        assert n == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip(estimates.PERCENTILES.values(), quantiles):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.002 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def test_temperature_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(TEMPERATURES_SQL)
    actual = estimates.approx_temperature_quantiles(spark, data_dir).collect()
    assert_quantiles_accurate(actual, dict(groups.fetchall()))


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(f"""
        SELECT epoch_us(ingest_time) // 60000000 * 60 + 60, list(epoch_ms(ingest_time) - 1000 * ts)
        FROM {readings_sql(timed=True)} GROUP BY 1""")
    actual = estimates.approx_arrival_delay(spark, data_dir).collect()
    assert_quantiles_accurate(actual, dict(groups.fetchall()))


def test_quantiles_are_accurate_after_merging_many_sketches(spark):
    df = spark.range(0, 500_000, 1, 200).withColumn("key", lit(0))
    result_df = approx_quantiles(
        df, ["key"], col("id") * 7_919 % 500_000, estimates.PERCENTILES
    )
    assert_quantiles_accurate(result_df.collect(), {0: range(500_000)})


def assert_frequent_items(actual, counts, inverse_support, inverse_error):
    total = sum(counts.values())
    assert {item for item, n in counts.items() if n * inverse_support >= total} <= {
        row[0] for row in actual
    }
    for item, estimate, reported_total in actual:
        assert reported_total == total
        assert 0 <= counts[item] - estimate <= total / inverse_error
        assert counts[item] >= total / inverse_support - total / inverse_error


def test_finds_all_frequent_words(spark, data_dir):
    counts = dict(
        connect_duckdb(data_dir)
        .sql(f"FROM ({WORD_COUNT_SQL}) WHERE word <> ''")
        .fetchall()
    )
    assert_frequent_items(
        estimates.approx_frequent_words(spark, data_dir).collect(), counts, 1000, 2000
    )


@pytest.mark.parametrize("order", ["shuffled", "frequent first"])
def test_finds_frequent_items_among_many_rare_items(spark, small_arrow_batches, order):
    items = (
        ["edge"] * 300
        + ["big"] * 900
        + ["below"] * 149
        + [f"rare{n}" for n in range(1651)]
    )
    if order == "shuffled":
        random.Random(5).shuffle(items)
    result_df = find_frequent_items(
        from_values(spark, items, "string").coalesce(2), "value", 10, 20
    )
    assert_frequent_items(result_df.collect(), Counter(items), 10, 20)


def assert_stable_thresholds(actual, groups):
    assert {row[0] for row in actual} == {
        key for key, v in groups.items() if len(set(v)) > 1
    }
    for key, n, threshold, n_high, low_mean, high_mean in actual:
        values = np.array(groups[key])
        high = values[values > threshold]
        low = values[values <= threshold]
        assert (n, n_high) == (len(values), len(high)) and 0 < n_high < n
        assert (low_mean, high_mean) == pytest.approx((low.mean(), high.mean()))
        assert threshold == pytest.approx((low_mean + high_mean) / 2)


def test_thresholds_are_stable(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(TEMPERATURES_SQL)
    actual = estimates.iterative_high_low_threshold(spark, data_dir).collect()
    assert_stable_thresholds(actual, dict(groups.fetchall()))


def create_grouped_values_df(spark, groups):
    records = [(key, value) for key, values in groups.items() for value in values]
    return from_records(spark, records, "key string, value double")


def test_thresholds_handle_extreme_and_nearly_equal_values(spark):
    groups = {
        "far": [-1e300, 1.0, 2.0],
        "near": [0.1] * 7 + [float(np.nextafter(0.1, 1))] * 3,
        "zeros": [0.0, -0.0],
    }
    result_df = compute_stable_thresholds(
        create_grouped_values_df(spark, groups), ["key"], "value", "seq"
    )
    assert_stable_thresholds(result_df.collect(), groups)


def test_exact_medians_and_percentiles(spark, either_plan):
    rng = random.Random(6)
    groups = {
        f"n={n}": [float(rng.randrange(30)) for _ in range(n)]
        for n in (1, 2, 3, 100, 101)
    }
    df = create_grouped_values_df(spark, groups)
    assert_rows(
        compute_medians(df, ["key"], "value", "seq"),
        [(key, len(v), np.median(v)) for key, v in groups.items()],
    )
    assert_rows(
        compute_percentiles(df, ["key"], "value", "seq", 99),
        [
            (key, np.percentile(v, 99, method="inverted_cdf"))
            for key, v in groups.items()
        ],
    )


def test_forecast_outperforms_moving_average_on_holdout_set(spark, data_dir):
    predictions = estimates.learned_next_temperature(spark, data_dir).toArrow()
    holdout = connect_duckdb(data_dir).sql(
        f"""
        SELECT seq, id, temperature,
               avg(temperature) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS baseline
        FROM {readings_sql(finite=True)} WINDOW w AS (PARTITION BY id ORDER BY seq)
        QUALIFY row_number() OVER w > greatest(10, 4 * count(*) OVER (PARTITION BY id) // 5)"""
    )
    assert_same_table(predictions.drop_columns("predicted"), holdout.to_arrow_table())
    actual, baseline, predicted = (
        predictions[name].to_numpy() for name in predictions.column_names[2:]
    )
    assert np.isfinite(predicted).all()
    assert np.abs(predicted - actual).mean() < np.abs(baseline - actual).mean()


def test_regime_with_few_samples_falls_back_to_pooled_weights(spark):
    # The last value is a perfect predictor in regime 0, as is the median in regimes 1 and 2.
    rows = [(0, 1.0)] * 1000 + [(1, 0.0)] * 2 + [(2, 0.0)] * 29
    examples_df = spark.createDataFrame(rows, "regime int, value double").selectExpr(
        "*",
        "true AS is_training",
        "1.0D AS last",
        "0.0D AS median",
        "50.0D AS baseline",
    )
    weights = dict(
        forecast.fit_blends(examples_df, "value")
        .select("regime", "last_weight")
        .collect()
    )
    assert [weights[regime] for regime in range(4)] == [1.0, 1.0, 0.0, 1.0]


def test_forecast_has_no_target_leakage(spark, sample_dir):
    def fit_and_predict(df):
        examples_df = forecast.build_forecast_examples(df, BY_ARRIVAL, "temperature")
        model = forecast.fit_blends(examples_df, "temperature")
        return forecast.predict(examples_df, model).select("seq", "predicted")

    df = load_readings(spark, sample_dir, finite=True)
    is_last = expr("seq = max(seq) OVER (PARTITION BY id)")
    modified_df = df.withColumn(
        "temperature", when(is_last, 999.0).otherwise(col("temperature"))
    )
    assert_same_rows(fit_and_predict(modified_df), fit_and_predict(df))
