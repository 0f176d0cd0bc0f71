"""Refitting and calibrating the four-feature model.

The features have at most ``4 * (max_rank + 1) ** 2`` combinations, 1,764 by default. A single
pass counts the pairs and conversions per combination. These counts are sufficient statistics, so
the fit is exact for any number of pairs and the solver never rescans the input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, lit

from stencilmart.audience.scoring import Scoring
from stencilmart.audience.settings import FEATURES, Model
from stencilmart.functions.keys import constant_array, range_shard
from stencilmart.modeling.outcomes import count_conversions
from stencilmart.modeling.solvers import fit_logistic, fit_isotonic
from stencilmart.session import pickle_module_by_value
from stencilmart.sources.dataset import create_local_df

pickle_module_by_value(__name__)

COEFFICIENTS = ["intercept", *(f"w_{feature}" for feature in FEATURES)]

_FIT_SCHEMA = "pairs bigint, converted bigint, " + ", ".join(
    f"{c} double" for c in COEFFICIENTS
)
_CALIBRATION_SCHEMA = (
    "z decimal(18,5), pairs bigint, converted bigint, calibrated double"
)


def _fit_cells(cells: pa.Table) -> dict[str, float | None]:
    trials = cells["pairs"].to_numpy()
    successes = cells["converted"].to_numpy()
    features = np.column_stack([cells[feature].to_numpy() for feature in FEATURES])
    coefficients = fit_logistic(features, trials, successes) or [None] * len(
        COEFFICIENTS
    )
    counts = {"pairs": int(trials.sum()), "converted": int(successes.sum())}
    return counts | dict(zip(COEFFICIENTS, coefficients, strict=True))


def _fit_batch(cells: pa.Table) -> pa.Table:
    fit = {"batch_id": cells["batch_id"][0].as_py(), **_fit_cells(cells)}
    types = {name: pa.float64() if name in COEFFICIENTS else pa.int64() for name in fit}
    return pa.Table.from_pylist([fit], pa.schema(types))


def fit_overall(outcomes: DataFrame) -> DataFrame:
    """Return one row with ``pairs``, ``converted`` and the ridge-penalised :data:`COEFFICIENTS`.

    The coefficients are null if none or all of the pairs converted.
    """
    fit = _fit_cells(count_conversions(outcomes, *FEATURES).toArrow())
    return create_local_df(outcomes.sparkSession, [fit.values()], _FIT_SCHEMA)


def fit_per_batch(outcomes: DataFrame, target_batches: DataFrame) -> DataFrame:
    """Fit each registered batch in parallel on its targets' pairs, as in :func:`fit_overall`."""
    counts = count_conversions(outcomes, "target_id", *FEATURES).join(
        target_batches.dropna(), "target_id"
    )
    cells = counts.groupBy("batch_id", *FEATURES).agg(
        F.sum("pairs").alias("pairs"), F.sum("converted").alias("converted")
    )
    return cells.groupBy("batch_id").applyInArrow(
        _fit_batch, f"batch_id bigint, {_FIT_SCHEMA}"
    )


def model_from_fit(fit: Row) -> Model | None:
    """Build a model from a :func:`fit_overall` or :func:`fit_per_batch` row; None if unfitted."""
    if fit.intercept is None:
        return None
    return Model(fit.intercept, {feature: fit[f"w_{feature}"] for feature in FEATURES})


def fit_calibration(outcomes: DataFrame) -> DataFrame:
    """Return the counts and isotonic purchase rate ``calibrated`` for each linear score ``z``."""
    score_counts = sorted(count_conversions(outcomes, "z").collect())
    rates = fit_isotonic((row.pairs, row.converted) for row in score_counts)
    rows = [(*row, rate) for row, rate in zip(score_counts, rates, strict=True)]
    return create_local_df(outcomes.sparkSession, rows, _CALIBRATION_SCHEMA)


def calibrated_audience(scoring: Scoring, calibration_df: DataFrame) -> DataFrame:
    """Return a run's audience with each member's max ``z`` and its :func:`fit_calibration` rate.

    Each score uses the rate of the nearest calibration point at or below it, falling back to the
    lowest point. ``calibrated`` is null if ``calibration_df`` is empty.
    """
    points = sorted(calibration_df.select("z", "calibrated").collect())
    index = range_shard(col("z"), [z for z, _ in points], "decimal(18,5)") - 1
    rate = get(
        constant_array([rate for _, rate in points], "double"), greatest(index, lit(0))
    )
    scores = scoring.eligible_scores().join(scoring.batches(), "target_id")
    max_scores = (F.max(name).alias(name) for name in ("prob_score", "z"))
    return (
        scores.groupBy("batch_id", "user_id")
        .agg(*max_scores)
        .withColumn("calibrated", rate)
    )
