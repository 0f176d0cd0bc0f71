"""Predefined audience queries over a directory of Parquet tables, using :data:`DEFAULT_SETTINGS`.

Queries that write use a new database in the shared directory; input tables are never modified.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stencilmart.audience import expansion, intake, mailing, refresh, reports, variants
from stencilmart.audience.job import (
    ScoringJob,
    get_audience_table,
    run_scoring_job,
    set_up_database,
    stage_related,
)
from stencilmart.audience.queue import get_claimable_targets
from stencilmart.audience.scoring import (
    AUDIENCE_COLUMNS,
    Scoring,
    apply_model,
    compute_features_from_counts,
    compute_rank_features,
)
from stencilmart.audience.settings import DEFAULT_SETTINGS
from stencilmart.audience.templated import run_templated_job
from stencilmart.operators.joins import null_safe_anti_join
from stencilmart.operators.relational import union_all
from stencilmart.plans.parameters import write_parameters
from stencilmart.resources import resource_path
from stencilmart.sources.dataset import load_folder_tables
from stencilmart.sources.folders import ScratchFolder
from stencilmart.sources.tables import TableFamily

RUN_DATE = DEFAULT_SETTINGS.run_date
TEMPLATED_RUN_DATE = date(2025, 4, 28)
BACKFILL_DAYS = 7
MAILING_BUDGET = 100
MESSAGE_TEMPLATE = "Member ${user}: ${event} (${concept}) starts ${date}."


def _build_scoring(spark: SparkSession, sf_dir: str) -> Scoring:
    return Scoring.of_pending(load_folder_tables(spark, sf_dir), DEFAULT_SETTINGS)


def _build_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _build_scoring(spark, sf_dir).audience()


def _write_parameter_file(family: TableFamily, run_date: date) -> str:
    params = {
        "database": family.database,
        "prefix": family.prefix,
        "sites": DEFAULT_SETTINGS.sites,
        "run_date": run_date,
    }
    folder = ScratchFolder(family.spark, "parameters")
    return write_parameters(family.spark, f"{folder.path}/run.tsv", params)


def _create_job_on_queue_copy(spark: SparkSession, sf_dir: str) -> ScoringJob:
    tables = load_folder_tables(spark, sf_dir)
    job = ScoringJob(TableFamily.scratch(spark, "queue"), DEFAULT_SETTINGS, tables)
    job.queue.create(tables["work_queue"])
    return job


def audience_scoring_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full daily job from a parameter file and return each audience with its campaign."""
    family = TableFamily.scratch(spark, "scoring")
    set_up_database(family, sf_dir)
    audience = run_scoring_job(
        spark, _write_parameter_file(family.with_prefix("home_"), RUN_DATE)
    )
    return intake.join_campaign(audience, family.table("campaign_batches").read())


def templated_audience_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render and run the job's SQL template for 10 ranks and 28 April, and return the audience."""
    family = TableFamily.scratch(spark, "templated").with_prefix("home_")
    set_up_database(family, sf_dir, writable=False)
    work_dir = ScratchFolder(spark, "templated_run").path
    return run_templated_job(
        spark, _write_parameter_file(family, TEMPLATED_RUN_DATE), work_dir
    )


def audience_by_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the home, north and coast market audiences, each under its own table prefix."""
    family = TableFamily.scratch(spark, "markets")
    tables = variants.score_markets(
        _build_scoring(spark, sf_dir), family, resource_path("markets.tsv")
    )
    return union_all(
        table.read().select(lit(market).alias("market"), *AUDIENCE_COLUMNS)
        for market, table in tables.items()
    )


def audience_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill audiences for the week ending on the run date."""
    history = TableFamily.scratch(spark, "backfill").table("audience_history")
    start_date = RUN_DATE - timedelta(days=BACKFILL_DAYS - 1)
    return variants.backfill(
        _build_scoring(spark, sf_dir), history, start_date, RUN_DATE
    )


def register_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append batches for newly requested campaigns and return all batches with ``is_new``."""
    tables = load_folder_tables(spark, sf_dir)
    existing = tables["campaign_batches"]
    batches = (
        TableFamily.scratch(spark, "intake").table("campaign_batches").create(existing)
    )
    batches.append(
        intake.build_new_batches(
            tables["campaign_requests"], batches.read(), DEFAULT_SETTINGS
        )
    )
    flagged = batches.read().join(
        existing.selectExpr("batch_id", "false AS is_new"), "batch_id", "left"
    )
    return flagged.fillna(True, ["is_new"])


def enqueue_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the requests and return the newly enqueued rows joined to their campaigns."""
    tables = load_folder_tables(spark, sf_dir)
    family = TableFamily.scratch(spark, "intake")
    batches = family.table("campaign_batches").create(tables["campaign_batches"])
    queue = family.table("work_queue").create(tables["work_queue"])
    intake.ingest_requests(
        tables["campaign_requests"], batches, queue, DEFAULT_SETTINGS
    )
    appended = null_safe_anti_join(queue.read(), tables["work_queue"], intake.QUEUE_KEY)
    return intake.join_campaign(appended, batches.read())


def validate_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a validation result for each distinct request and quarantine the invalid ones."""
    tables = load_folder_tables(spark, sf_dir)
    classified = intake.classify_requests(
        tables["campaign_requests"], tables["related_categories"]
    )
    quarantine = TableFamily.scratch(spark, "intake").table("request_quarantine")
    quarantine.create(intake.filter_invalid_requests(classified))
    return classified


def claim_pending(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Claim the pending targets in a copy of the queue and return the stored claim."""
    return _create_job_on_queue_copy(spark, sf_dir).claim()


def complete_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one claim-and-complete cycle on a copy of the queue and return the updated copy."""
    job = _create_job_on_queue_copy(spark, sf_dir)
    job.claim()
    job.complete()
    return job.queue.read()


def select_related(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage and return the deduplicated related categories of the pending targets."""
    tables = load_folder_tables(spark, sf_dir)
    staging = TableFamily.scratch(spark, "staging")
    claim = get_claimable_targets(tables["work_queue"])
    return stage_related(
        tables["related_categories"], claim, staging.table("stage_related")
    )


def browse_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each cohort user's recent browses in every category related to a pending target."""
    return _build_scoring(spark, sf_dir).ranked_activity(["browse"]).drop("signal")


def bid_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each cohort user's recent bids in every category related to a pending target."""
    return _build_scoring(spark, sf_dir).ranked_activity(["bid"]).drop("signal")


def candidate_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the (user, pending target) pairs with any browse or bid signal."""
    return _build_scoring(spark, sf_dir).candidates()


def signal_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the wide feature table of counts per signal and rank for each user-target pair."""
    return _build_scoring(spark, sf_dir).rank_counts()


def propensity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the features, linear score and purchase probability for each user-target pair."""
    return _build_scoring(spark, sf_dir).scores()


def rescore_signal_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the wide feature table and score it for 10 ranks without rescanning the logs."""
    matrix_table = TableFamily.scratch(spark, "features").table("signal_matrix")
    matrix_table.create(signal_matrix(spark, sf_dir))
    return apply_model(
        compute_features_from_counts(matrix_table.read(), max_rank=10),
        DEFAULT_SETTINGS.model,
    )


def three_signal_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the model features plus purchase features for the related buy categories."""
    scoring = _build_scoring(spark, sf_dir)
    signals = ["browse", "bid", "buy"]
    return compute_rank_features(
        scoring.activity(signals), scoring.lists, DEFAULT_SETTINGS.max_rank, signals
    )


def suppress_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the scores, delete recent buyers of the requested targets and return the rest."""
    scoring = _build_scoring(spark, sf_dir)
    scores = refresh.store_scores(
        scoring, TableFamily.scratch(spark, "scores").table("scores")
    )
    refresh.delete_recent_buyers(scoring, scores)
    return scores.read().select(*refresh.SCORE_COLUMNS)


def batch_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each user's highest score per pending batch, excluding recent buyers."""
    output_table = TableFamily.scratch(spark, "audience").table("audience")
    return output_table.create(_build_audience(spark, sf_dir)).read()


def audience_refresh_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the previous day's audience, merge in the current one and return the change log."""
    current_run = _build_scoring(spark, sf_dir)
    family = TableFamily.scratch(spark, "refresh")
    previous_settings = replace(DEFAULT_SETTINGS, run_date=RUN_DATE - timedelta(days=1))
    previous_run = replace(current_run, settings=previous_settings)
    audience_table = get_audience_table(family)
    audience_table.replace_partitions(previous_run.audience())
    return refresh.merge_audience(
        audience_table, current_run.audience(), family.table("audience_changes")
    )


def late_data_rescore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store scores as of midnight, rescore for late-arriving rows and return the corrections."""
    scoring = _build_scoring(spark, sf_dir)
    family = TableFamily.scratch(spark, "scores")
    cutoff = datetime.combine(RUN_DATE, time())
    scores = refresh.store_scores(
        refresh.get_scoring_as_of(scoring, cutoff), family.table("scores")
    )
    return refresh.rescore_late_rows(
        scoring, scores, cutoff, family.table("corrections")
    )


def browse_filter_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the browses and users remaining after each of the job's filters."""
    return reports.compute_browse_funnel(_build_scoring(spark, sf_dir))


def target_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count batches, related ranks, scored users and suppressed buyers per pending target."""
    return reports.compute_target_coverage(_build_scoring(spark, sf_dir))


def lookback_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each pending target's browse reach for four lookback windows and three rank limits."""
    return reports.compute_reach_by_window(
        _build_scoring(spark, sf_dir), [1, 3, 10, 20], [5, 10, 20]
    )


def approx_target_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the browse reach of every target, whether or not it was requested."""
    return reports.estimate_reach(load_folder_tables(spark, sf_dir), DEFAULT_SETTINGS)


def audience_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the audience size and score statistics for each pending batch."""
    scoring = _build_scoring(spark, sf_dir)
    return reports.summarize_batches(scoring.audience(), scoring.claim)


def audience_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each audience member's highest-scoring target and its features."""
    return reports.explain_audience_members(_build_scoring(spark, sf_dir))


def audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the users shared by each pair of batches."""
    return reports.compute_batch_overlap(_build_audience(spark, sf_dir))


def top_users_per_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Limit each audience to its :data:`MAILING_BUDGET` highest-scoring users."""
    return mailing.select_top_users(_build_audience(spark, sf_dir), MAILING_BUDGET)


def best_batch_per_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the single batch for which each user should be contacted."""
    return mailing.select_best_batch_per_user(_build_audience(spark, sf_dir))


def control_group_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the audiences with a deterministic 10% of users held out as a control group."""
    return mailing.assign_arms(_build_audience(spark, sf_dir))


def audience_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render one message per audience member, export them by batch and read them back."""
    scoring = _build_scoring(spark, sf_dir)
    output_dir = ScratchFolder(spark, "messages").path
    messages = mailing.render_messages(
        scoring.audience(), scoring.tables["campaign_batches"], MESSAGE_TEMPLATE
    )
    mailing.export_messages(messages, output_dir)
    return mailing.read_messages(spark, output_dir)


def widen_related_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return users who browsed closely related categories within four hops of a pending target."""
    return expansion.expand_audience(
        load_folder_tables(spark, sf_dir), DEFAULT_SETTINGS
    )


def lookalike_propagation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score users by their proximity in the browse graph to buyers of the pending targets."""
    table = TableFamily.scratch(spark, "lookalike").table("browse_graph")
    graph = expansion.store_browse_graph(
        load_folder_tables(spark, sf_dir), DEFAULT_SETTINGS, table
    )
    return expansion.propagate_scores(graph)
