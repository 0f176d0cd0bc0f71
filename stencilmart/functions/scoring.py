"""Column expressions for logistic regression scoring with fixed rounding rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr, floor, greatest, least, lit, when

_WEIGHT_SCALE = 10**9
_SCORE_SCALE = 10**5
_LOWEST_SCORE = -20.0


def _round_half_up(positive_value: Column, decimals: int) -> Column:
    scale = float(10**decimals)
    return floor(positive_value * scale + 0.5) / scale


def count_positive(columns: Sequence[str]) -> Column:
    """Count the columns with a positive value in each row, treating null as zero."""
    return expr(" + ".join(f"if(`{column}` > 0, 1, 0)" for column in columns) or "0")


def any_positive(columns: Sequence[str]) -> Column:
    """Return 1 for rows where any of the columns is positive, otherwise 0."""
    return least(count_positive(columns), lit(1))


def linear_score(weights: Mapping[str, float], intercept: float) -> Column:
    """Compute the weighted sum of integer features, rounded half away from zero to five decimals.

    ``weights`` maps column names or SQL expressions to weights, which are rounded to nine
    decimals. The sum uses 64-bit fixed-point arithmetic, which is as exact as the decimal type
    and avoids per-row allocations.
    """
    terms = [
        f"{round(weight * _WEIGHT_SCALE)}L * ({term})"
        for term, weight in weights.items()
    ]
    total = " + ".join([f"{round(intercept * _WEIGHT_SCALE)}L", *terms])
    divisor = _WEIGHT_SCALE // _SCORE_SCALE
    return expr(
        f"sign({total}) * ((abs({total}) + {divisor // 2}) div {divisor}) / {_SCORE_SCALE}"
    )


def logistic(z: Column) -> Column:
    """Compute ``1 / (1 + exp(-z))`` to six decimals, first rounding the denominator to five.

    Extreme scores saturate at exactly 0 or 1 and never overflow.
    """
    denominator = _round_half_up(1 + exp(-greatest(z, lit(_LOWEST_SCORE))), 5)
    return when(z.isNotNull(), _round_half_up(1 / denominator, 6))
