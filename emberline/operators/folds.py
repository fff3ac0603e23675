"""Built-in folds, which also serve as examples of how to support partial aggregation."""

import numpy as np

from emberline.operators.arrow_groups import Chunk
from emberline.operators.custom import Fold


def mean_and_variance(value_col: str) -> Fold:
    """Build a fold that computes `n`, `mean` and the population `variance`.

    Partial states are merged using the Chan-Golub-LeVeque formula. Unlike with the naive
    sum-of-squares method, the variance is never negative and is exactly 0 for constant input.
    """

    def merge(left: tuple, right: tuple) -> tuple:
        (n_left, mean_left, m2_left), (n_right, mean_right, m2_right) = left, right
        if n_left == 0:
            return right
        n = n_left + n_right
        delta = mean_right - mean_left
        mean = mean_left + delta * (n_right / n)
        return n, mean, m2_left + m2_right + delta * delta * (n_left * n_right / n)

    def add(state: tuple, chunk: Chunk) -> tuple:
        origin = float(chunk[value_col][0])
        offsets = chunk[value_col] - origin
        mean_offset = float(offsets.sum()) / len(offsets)
        offsets -= mean_offset
        return merge(
            state,
            (len(offsets), origin + mean_offset, float((offsets * offsets).sum())),
        )

    return Fold(
        inputs=[value_col],
        state="n bigint, mean double, squares double",
        result="n bigint, mean double, variance double",
        start=lambda: (0, 0.0, 0.0),
        add=add,
        merge=merge,
        finish=lambda state: (state[0], state[1], state[2] / state[0]),
    )


def exponential_smoothing(value_col: str, time_col: str, weight: float) -> Fold:
    """Build an exponential moving average fold with smoothing factor `weight`.

    The average is seeded with the first value. The result contains `n`, the last `time_col` and
    the smoothed `value_col`. Segments are smoothed independently: earlier values decay by a known
    factor, so their contribution can be added during the merge.
    """
    decay = 1 - weight

    def merge(left: tuple, right: tuple) -> tuple:
        (n_left, first_left, _, ema_left), (
            n_right,
            first_right,
            last_time,
            ema_right,
        ) = (left, right)
        if n_left == 0:
            return right
        total_decay = decay**n_right
        correction = total_decay * ema_left - total_decay * first_right
        return n_left + n_right, first_left, last_time, ema_right + correction

    def add(state: tuple, chunk: Chunk) -> tuple:
        values = chunk[value_col]
        weights = decay ** np.arange(len(values) - 1, -1, -1, dtype=float)
        weights[1:] *= weight
        ema = float((weights * values).sum())
        return merge(
            state, (len(values), float(values[0]), int(chunk[time_col][-1]), ema)
        )

    def step(state: tuple, event_time: int, value: float) -> tuple:
        n, first, _, ema = state
        return (
            (n + 1, first, event_time, decay * ema + weight * value)
            if n
            else (1, value, event_time, value)
        )

    return Fold(
        inputs=[time_col, value_col],
        state="n bigint, first double, last_time bigint, smoothed double",
        result=f"n bigint, {time_col} bigint, {value_col} double",
        start=lambda: (0, 0.0, 0, 0.0),
        add=add,
        merge=merge,
        finish=lambda state: (state[0], state[2], state[3]),
        step=step,
    )
