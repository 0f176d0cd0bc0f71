"""Tests for model convergence, calibration and generalization to held-out users."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from stencilmart.audience.expected_sql import (
    PENDING_CLAIM,
    SCORING_CTES,
    build_scoring_ctes,
)
from stencilmart.audience.settings import FEATURES
from stencilmart.modeling import queries
from stencilmart.modeling.count_model import CountModel
from stencilmart.modeling.expected_sql import OUTCOMES
from stencilmart.modeling.refit import COEFFICIENTS
from stencilmart.modeling.solvers import fit_logistic, fit_isotonic
from stencilmart.sources.folders import ScratchFolder
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import (
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
    get_sample_folder,
)


def assert_optimal(fit, pairs):
    """Assert that the gradient over the unaggregated user-target pairs is near zero.

    The objective is convex, so a zero gradient implies a global minimum.
    """
    assert (fit.pairs, fit.converted) == (len(pairs), pairs.converts.sum())
    if pairs.converts.nunique() < 2:
        assert all(fit[name] is None for name in COEFFICIENTS)
        return
    design_matrix = np.column_stack([np.ones(len(pairs)), pairs[list(FEATURES)]])
    coefficients = np.array([fit[name] for name in COEFFICIENTS])
    residuals = (
        1 / (1 + np.exp(-design_matrix @ coefficients)) - pairs.converts.to_numpy()
    )
    gradient = design_matrix.T @ residuals + np.r_[0, coefficients[1:]]
    assert np.abs(gradient).max() < 1e-6 * len(pairs) + 1e-4


def test_global_refit_is_optimal(spark, folder):
    [fit] = queries.refit_propensity_model(spark, folder).collect()
    assert_optimal(fit, connect_duckdb(folder).sql(OUTCOMES).df())


def test_per_batch_refit_is_optimal(spark, folder):
    sql = f"FROM ({OUTCOMES}) JOIN ({PENDING_CLAIM}) USING (target_id) WHERE batch_id IS NOT NULL"
    batches = dict(list(connect_duckdb(folder).sql(sql).df().groupby("batch_id")))
    for fit in queries.refit_model_per_batch(spark, folder).collect():
        assert_optimal(fit, batches.pop(fit.batch_id))
    assert not batches


def test_fit_logistic_handles_separable_data_with_large_counts():
    features = np.array([[0], [20]])
    trials = np.array([10**11, 10**3])
    intercept, weight = fit_logistic(features, trials, np.array([0, 10**3]))
    probabilities = 1 / (1 + np.exp(-(intercept + weight * features[:, 0])))
    assert trials @ probabilities == pytest.approx(10**3, rel=1e-6)
    assert 20 * 10**3 * (1 - probabilities[1]) == pytest.approx(weight, rel=1e-3)
    assert fit_logistic(features, trials, trials) is None


def test_calibration_matches_isotonic_min_max_formula(spark, folder):
    sql = f"SELECT z, count(*), count(*) FILTER (converts) FROM ({OUTCOMES}) GROUP BY 1 ORDER BY 1"
    score_counts = connect_duckdb(folder).sql(sql).fetchall()
    cum_pairs, cum_conversions = (
        np.cumsum([0, *(row[i] for row in score_counts)]) for i in (1, 2)
    )

    def compute_isotonic_rate(i: int) -> float:
        interval_rates = (cum_conversions[i + 1 :] - cum_conversions[: i + 1, None]) / (
            cum_pairs[i + 1 :] - cum_pairs[: i + 1, None]
        )
        return float(interval_rates.min(axis=1).max())

    expected = [(*row, compute_isotonic_rate(i)) for i, row in enumerate(score_counts)]
    assert_rows(queries.calibrate_scores(spark, folder), expected)


def test_applies_previous_week_calibration_to_current_audience(spark, folder):
    calibration_sql = f"""{build_scoring_ctes("2025-04-24")}
        SELECT z, count(*), count(*) FILTER (EXISTS (
          SELECT 1 FROM purchases p WHERE p.user_id = s.user_id AND category_id = s.target_id
            AND site IN (0, 100) AND purchase_date BETWEEN '2025-04-24' AND '2025-04-30'))
        FROM scores s GROUP BY 1 ORDER BY 1"""
    audience_sql = f"""{SCORING_CTES} SELECT batch_id, user_id, max(kept.prob_score), max(z)
        FROM kept JOIN scores USING (user_id, target_id) JOIN claim USING (target_id)
        GROUP BY ALL"""
    score_counts = connect_duckdb(folder).sql(calibration_sql).fetchall()
    scores = [row[0] for row in score_counts]
    rates = fit_isotonic(row[1:] for row in score_counts)
    expected = [
        (*member, rates[max(bisect_right(scores, member[-1]) - 1, 0)])
        for member in connect_duckdb(folder).sql(audience_sql).fetchall()
    ]
    assert_rows(queries.apply_calibration_job(spark, folder), expected)


def test_training_logs_non_convergence(frame, caplog):
    df = frame(
        "n bigint, converted boolean", *((n % 9, n % 9 > n % 7) for n in range(900))
    )
    CountModel.train(df, ["n"])
    assert "not converged" not in caplog.text
    CountModel.train(df, ["n"], max_steps=1)
    assert "not converged" in caplog.text


def test_count_model_beats_base_rate_on_held_out_users(spark):
    def log_loss(labels, probability):
        return -np.mean(np.where(labels, np.log(probability), np.log(1 - probability)))

    folder = get_sample_folder("sf0.1")
    pairs = connect_duckdb(folder).sql(OUTCOMES).df()
    is_held_out = pairs.user_id % 5 == 0
    scored_df = queries.rank_count_model(spark, folder)
    expected = pairs.loc[is_held_out, ["user_id", "target_id", "converts"]]
    assert_rows(scored_df.drop("predicted"), expected.itertuples(index=False))
    scored_pdf = scored_df.toPandas()
    assert (
        scored_pdf.converted.sum() >= 100
        and scored_pdf.predicted.between(0, 1, "neither").all()
    )
    baseline_loss = log_loss(scored_pdf.converted, pairs.converts[~is_held_out].mean())
    assert log_loss(scored_pdf.converted, scored_pdf.predicted) <= 0.95 * baseline_loss


def test_held_out_purchases_do_not_leak_into_predictions(spark, odd_folder, tmp_path):
    rows = generate_edge_case_rows(seed=1)
    rows["purchases"] = [
        row for row in rows["purchases"] if row[0] is None or row[0] % 5
    ]
    baseline, masked = (
        queries.rank_count_model(spark, folder)
        .toPandas()
        .sort_values(["user_id", "target_id"])
        for folder in (odd_folder, write_tables(tmp_path, rows))
    )
    assert baseline.converted.any() and not masked.converted.any()
    assert list(masked.predicted) == pytest.approx(list(baseline.predicted), rel=1e-9)


def test_count_model_predicts_small_constant_without_conversions(frame):
    df = frame("n bigint, converted boolean", *((n, False) for n in range(4)))
    predictions = df.select(CountModel.train(df, ["n"]).probability()).distinct()
    assert collect_sorted_rows(predictions) == [(pytest.approx(0.1),)]


def test_count_model_sets_codegen_limit_and_stores_only_held_out_pairs(
    spark, odd_folder, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    limits = {}
    stored_folds = set()

    def spy_store(folder, df, original=ScratchFolder.store):
        stored_df = original(folder, df)
        if "predicted" in df.columns:
            limits["scoring"] = spark.conf.get(conf_key)
        if {"user_id", "browse_01"} <= set(df.columns):
            stored_folds.update(row.user_id % 5 for row in stored_df.collect())
        return stored_df

    def spy_fit(estimator, df, original=LogisticRegression.fit):
        limits["training"] = spark.conf.get(conf_key)
        return original(estimator, df)

    monkeypatch.setattr(ScratchFolder, "store", spy_store)
    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    original_limit = spark.conf.get(conf_key)
    queries.rank_count_model(spark, odd_folder)
    assert stored_folds == {0}
    assert limits == {"training": "8000", "scoring": "8000"}
    assert spark.conf.get(conf_key) == original_limit
