"""A purchase model that uses all per-rank counts as features, trained with Spark MLlib."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from stencilmart.plans.parameters import parse_number, read_bindings, write_parameters
from stencilmart.session import limit_codegen_method_size
from stencilmart.sources.folders import (
    ScratchFolder,
    latest_version_path,
    publish_version,
)
from stencilmart.sources.tables import validate_identifier

log = logging.getLogger(__name__)

_TRANSFORMS = {"any": "double(`{}` > 0)", "log": "log1p(`{}`)"}
"""Each count produces two features: a binary activity indicator and a log-scaled count."""

_PRIOR_STRENGTH = 50
_TOLERANCE = 1e-4
_MAX_LOGIT = 30
_MODEL_FILE = "weights.tsv"


def _term_sql(term: str) -> str:
    transform, column = term.split("_", 1)
    return _TRANSFORMS[transform].format(validate_identifier(column))


@dataclass(frozen=True)
class CountModel:
    """A logistic regression model with terms named ``any_<column>`` and ``log_<column>``."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def train(
        cls, outcomes: DataFrame, columns: Sequence[str], max_steps: int = 500
    ) -> CountModel:
        """Train a model to predict ``converted`` from count columns.

        Identical rows are first aggregated into one weighted row, which greatly reduces the data
        because the counts are sparse. The L2 penalty decreases as the row count grows. If only one
        class is present, the model predicts a smoothed constant rate. Training runs until the loss
        converges and logs a warning if it reaches ``max_steps`` first.
        """
        terms = [
            f"{transform}_{column}" for transform in _TRANSFORMS for column in columns
        ]
        spark = outcomes.sparkSession
        with ScratchFolder(spark, "training") as scratch, limit_codegen_method_size(
            spark
        ):
            weighted_rows = scratch.store(
                outcomes.groupBy("converted", *columns).count()
            )
            class_counts = dict(
                weighted_rows.groupBy("converted").sum("count").collect()
            )
            if len(class_counts) < 2:
                return cls(
                    math.log(
                        (class_counts.get(True, 0) + 0.5)
                        / (class_counts.get(False, 0) + 0.5)
                    ),
                    {},
                )
            feature_exprs = (f"{_term_sql(term)} AS {term}" for term in terms)
            examples = weighted_rows.selectExpr(
                "double(converted) AS label", "count", *feature_exprs
            )
            vectors = VectorAssembler(inputCols=terms, outputCol="features").transform(
                examples
            )
            reg_param = _PRIOR_STRENGTH / sum(class_counts.values())
            model = LogisticRegression(
                weightCol="count", regParam=reg_param, maxIter=max_steps, tol=_TOLERANCE
            ).fit(vectors)
            if model.summary.totalIterations >= max_steps:
                log.warning(
                    "the count model has not converged after %d steps", max_steps
                )
        weights = model.coefficients.toArray().tolist()
        return cls(model.intercept, dict(zip(terms, weights, strict=True)))

    def probability(self) -> Column:
        """Return the predicted purchase probability, strictly between 0 and 1."""
        weighted_terms = (
            f"{weight!r}D * {_term_sql(term)}" for term, weight in self.weights.items()
        )
        logit = " + ".join([f"{self.intercept!r}D", *weighted_terms])
        clipped_logit = f"greatest(-{_MAX_LOGIT}, least({_MAX_LOGIT}, {logit}))"
        return expr(f"1 / (1 + exp(-{clipped_logit}))")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish the model to ``folder`` as a parameter file, replacing any previous version."""
        with publish_version(spark, folder) as version_path:
            parameters = {"intercept": self.intercept, **self.weights}
            write_parameters(spark, f"{version_path}/{_MODEL_FILE}", parameters)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CountModel:
        """Load the latest model version from ``folder``."""
        bindings = read_bindings(
            spark, f"{latest_version_path(spark, folder)}/{_MODEL_FILE}"
        )
        weights = {term: parse_number(text) for term, text in bindings}
        return cls(weights.pop("intercept"), weights)
