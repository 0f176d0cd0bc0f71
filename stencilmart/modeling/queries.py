"""Entry points for model evaluation and training on a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stencilmart.audience.scoring import Scoring
from stencilmart.audience.settings import DEFAULT_SETTINGS
from stencilmart.audience.signals import (
    repartition_by_user,
    get_count_column_names,
    get_eligible_browses,
)
from stencilmart.functions.keys import key_shard
from stencilmart.modeling import evaluation, refit
from stencilmart.modeling.count_model import CountModel
from stencilmart.modeling.outcomes import (
    OUTCOME_DAYS,
    get_outcome_purchases,
    with_conversion_label,
)
from stencilmart.modeling.related import rank_related_categories
from stencilmart.session import limit_codegen_method_size
from stencilmart.sources.dataset import load_folder_tables
from stencilmart.sources.folders import ScratchFolder
from stencilmart.sources.tables import TableFamily

NUM_FOLDS = 5


def _build_scoring(spark: SparkSession, sf_dir: str) -> Scoring:
    return Scoring.of_pending(load_folder_tables(spark, sf_dir), DEFAULT_SETTINGS)


def _build_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    scoring = _build_scoring(spark, sf_dir)
    return with_conversion_label(scoring.scores(), scoring)


def score_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the following week's conversion rate and lift for each score band."""
    return evaluation.conversion_by_band(_build_outcomes(spark, sf_dir))


def score_auc_by_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the ROC AUC of the scores against subsequent purchases for each target."""
    return evaluation.auc_by(_build_outcomes(spark, sf_dir), "target_id")


def rank_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the conversion rate for activity at each signal and rank."""
    scoring = _build_scoring(spark, sf_dir)
    return evaluation.conversion_by_rank(
        with_conversion_label(scoring.ranked_activity(), scoring)
    )


def repeat_purchase_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the time between repeat purchases in each category."""
    return evaluation.purchase_gaps(
        load_folder_tables(spark, sf_dir)["purchases"], DEFAULT_SETTINGS
    )


def rebuild_related_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild and save the ranked browse-category lists using purchases made after the run."""
    tables = load_folder_tables(spark, sf_dir)
    browses = get_eligible_browses(tables, DEFAULT_SETTINGS)
    rankings = rank_related_categories(
        browses, get_outcome_purchases(tables, DEFAULT_SETTINGS)
    )
    return (
        TableFamily.scratch(spark, "related")
        .table("related_categories")
        .create(rankings)
        .read()
    )


def refit_propensity_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the five coefficients on subsequent purchases and save them for the scoring job."""
    fit_result = refit.fit_overall(_build_outcomes(spark, sf_dir))
    if model := refit.model_from_fit(fit_result.first()):
        model.save(spark, ScratchFolder(spark, "model").path)
    return fit_result


def refit_model_per_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the five coefficients separately for each pending batch."""
    scoring = _build_scoring(spark, sf_dir)
    return refit.fit_per_batch(
        with_conversion_label(scoring.scores(), scoring), scoring.batches()
    )


def calibrate_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a monotonic mapping from model scores to observed purchase rates."""
    table = TableFamily.scratch(spark, "calibration").table("calibration")
    return table.create(refit.fit_calibration(_build_outcomes(spark, sf_dir))).read()


def apply_calibration_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a calibration fitted on the prior week's run and publish today's calibrated audience."""
    current_run = _build_scoring(spark, sf_dir)
    family = TableFamily.scratch(spark, "calibration")
    prior_run_date = DEFAULT_SETTINGS.run_date - timedelta(days=OUTCOME_DAYS)
    prior_run = replace(
        current_run, settings=replace(DEFAULT_SETTINGS, run_date=prior_run_date)
    )
    calibration_table = family.table("calibration")
    calibration_table.create(
        refit.fit_calibration(with_conversion_label(prior_run.scores(), prior_run))
    )
    audience = refit.calibrated_audience(current_run, calibration_table.read())
    return family.table("calibrated_audience").create(audience).read()


def rank_count_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the 40 count columns for 80% of users and predict for the held-out 20%."""
    scoring = _build_scoring(spark, sf_dir)
    model_folder = ScratchFolder(spark, "count_model")
    scratch = ScratchFolder(spark, "count_scoring")
    # Split users while their rows are still narrow to avoid materializing the wide training rows.
    pairs = with_conversion_label(
        scoring.rank_counts(repartition_by_user(scratch.store(scoring.activity()))),
        scoring,
    )
    is_holdout = key_shard("user_id", NUM_FOLDS) == 0
    model = CountModel.train(
        pairs.where(~is_holdout), get_count_column_names(DEFAULT_SETTINGS.max_rank)
    )
    model.save(spark, model_folder.path)
    prediction = (
        CountModel.load(spark, model_folder.path).probability().alias("predicted")
    )
    holdout_pairs = scratch.store(pairs.where(is_holdout))
    with limit_codegen_method_size(spark):
        return scratch.store(
            holdout_pairs.select("user_id", "target_id", "converted", prediction)
        )
