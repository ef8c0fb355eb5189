"""Utilities for fitting small models on a bounded sample of labelled rows."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

_HISTORY = 8
_SUFFICIENT_DECREASE = 1e-4
_SMALLEST_STEP = 1e-8


def bounded_sample(
    df: DataFrame, sort_key: Column, max_rows: int, size: Column, max_size: int
) -> pa.Table:
    """Collect up to ``max_rows`` rows with the lowest ``sort_key``, capping their total ``size`` at ``max_size``."""
    sample = df.select(
        struct("*").alias("row"), sort_key.alias("lot"), size.alias("size")
    )
    sample = sample.filter(col("size") <= max_size).orderBy("lot").limit(max_rows)
    running_size = F.sum("size").over(
        Window.orderBy("lot").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sample.withColumn("so_far", running_size)
        .filter(col("so_far") <= max_size)
        .select("row.*")
        .toArrow()
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Return the minimizer of a smooth function, using L-BFGS with a backtracking line search.

    ``objective`` must return the function's value and gradient.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY)
    for _ in range(max_steps):
        direction = -_inverse_hessian_times(gradient, history)
        step_size = 1.0
        while True:
            next_value, next_gradient = objective(x + step_size * direction)
            if next_value <= value + _SUFFICIENT_DECREASE * step_size * (
                gradient @ direction
            ):
                break
            step_size /= 2
            if step_size < _SMALLEST_STEP:
                return x
        delta_x = step_size * direction
        delta_grad = next_gradient - gradient
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
        improvement = value - next_value
        x = x + delta_x
        value = next_value
        gradient = next_gradient
        if improvement <= tolerance * abs(value):
            break
    return x


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ result / (delta_x @ delta_grad))
        result -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    result *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for delta_x, delta_grad in history:
        result += (
            alphas.pop() - delta_grad @ result / (delta_x @ delta_grad)
        ) * delta_x
    return result
