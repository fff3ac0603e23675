"""Forecast each key's next value using a learned blend of three base forecasts.

The last value tracks drift best, the median of the last three is robust to spikes, and the moving
average smooths noise. The best blend depends on the regime, defined by recent volatility and
whether the last value looks like a spike. Training runs a grid search over blend weights per
regime, scored by mean absolute error in a single aggregation. Each regime's scores are then shrunk
toward the global scores, with stronger shrinkage for regimes that have fewer training rows.
"""

from functools import reduce
from itertools import pairwise
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from emberline.functions.measures import count
from emberline.functions.numbers import is_finite
from emberline.operators.ordering import Ordering, overall, lag_field, cumulative

HISTORY_LENGTH = 10
GRID_STEPS = 5
# (last value weight, median weight); the remaining weight goes to the moving average.
BLEND_WEIGHTS = [
    (last / GRID_STEPS, median / GRID_STEPS)
    for last in range(GRID_STEPS + 1)
    for median in range(GRID_STEPS + 1 - last)
]
# Volatility (recent mean absolute change) is bucketed by powers of four, 4^-LEVELS to 4^LEVELS.
LEVELS = 4
SPIKE_STEPS = 3
# Prior strength: the global scores carry the same weight as this many rows from a regime.
PRIOR_ROWS = 30


def build_forecast_examples(
    df: DataFrame, by: Ordering, value_col: str, training_percent: int = 80
) -> DataFrame:
    """Return rows that have a full lookback window, along with their base forecasts.

    `baseline` is the moving average. `is_training` flags the earliest `training_percent` percent
    of each key's rows.
    """
    lags = {
        f"_lag{offset}": lag_field(value_col, offset)
        for offset in range(HISTORY_LENGTH, 0, -1)
    }
    lagged_df = by.scan(df, _nth=cumulative(count()), _n=overall(count()), **lags)
    history = [col(name) for name in lags]
    lag3, lag2, lag1 = history[-3:]
    median = greatest(least(lag3, lag2), least(greatest(lag3, lag2), lag1))
    volatility = _mean([F.abs(curr - prev) for prev, curr in pairwise(history)])
    level = floor(least(greatest(log(4.0, volatility), lit(-LEVELS)), lit(LEVELS)))
    is_spike = F.abs(lag1 - median) > SPIKE_STEPS * volatility
    return lagged_df.filter(col("_nth") > HISTORY_LENGTH).select(
        *by.order,
        *by.keys,
        value_col,
        (100 * col("_nth") <= training_percent * col("_n")).alias("is_training"),
        (2 * level + is_spike.cast("int")).cast("int").alias("regime"),
        lag1.alias("last"),
        median.alias("median"),
        _mean(history).alias("baseline"),
    )


def fit_blends(examples_df: DataFrame, value_col: str) -> DataFrame:
    """Return the best blend weights and the training row count `n` for every possible `regime`.

    `error` is normalized by the regime's worst blend so it is comparable across volatility levels.
    """
    mae_exprs = [
        avg(F.abs(_blend(*map(lit, weights)) - col(value_col)))
        for weights in BLEND_WEIGHTS
    ]
    training_groups = examples_df.filter("is_training").groupBy("regime")
    errors_df = training_groups.agg(
        F.count("*").alias("n"), array(*mae_exprs).alias("errors")
    )
    regimes_df = examples_df.sparkSession.range(-2 * LEVELS, 2 * LEVELS + 2, 1, 1)
    scored_df = (
        regimes_df.select(col("id").cast("int").alias("regime"))
        .join(errors_df, "regime", "left")
        .fillna({"n": 0})
    )
    n = col("n")
    global_window = Window.partitionBy()

    def score_blend(index: int, last_weight: float, median_weight: float) -> Column:
        relative_error = try_divide(col("errors")[index], array_max("errors"))
        regime_error = when(is_finite(relative_error), relative_error).otherwise(1.0)
        global_error = F.sum(n * regime_error).over(global_window) / greatest(
            F.sum(n).over(global_window), lit(1)
        )
        error = (n * regime_error + PRIOR_ROWS * global_error) / (n + PRIOR_ROWS)
        weights = lit(last_weight).alias("last_weight"), lit(median_weight).alias(
            "median_weight"
        )
        return struct(error.alias("error"), *weights)

    best_blend = least(
        *[score_blend(index, *weights) for index, weights in enumerate(BLEND_WEIGHTS)]
    )
    return scored_df.select("regime", "n", best_blend.alias("best")).select(
        "regime", "n", "best.*"
    )


def predict(examples_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add the `predicted` column, falling back to the median if the blend is not finite."""
    blend = _blend(col("last_weight"), col("median_weight"))
    predicted = when(is_finite(blend), blend).otherwise(col("median"))
    # Safe to broadcast: the model has at most two rows per volatility level.
    return examples_df.join(broadcast(model_df), "regime", "left").select(
        *examples_df.columns, predicted.alias("predicted")
    )


def _blend(last_weight: Column, median_weight: Column) -> Column:
    baseline_weight = 1 - last_weight - median_weight
    return (
        last_weight * col("last")
        + median_weight * col("median")
        + baseline_weight * col("baseline")
    )


def _mean(values: list[Column]) -> Column:
    return reduce(add, values) / len(values)
