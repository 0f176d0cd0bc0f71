"""Tests for the scoring job's persisted state: ingestion, queue claims, reruns and recovery."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from stencilmart.audience import expected_sql, queries, refresh, variants
from stencilmart.audience.job import (
    ClaimHeldError,
    ScoringJob,
    get_audience_table,
    read_job_parameters,
    set_up_database,
)
from stencilmart.audience.scoring import AUDIENCE_COLUMNS, Scoring
from stencilmart.audience.settings import FEATURES, DEFAULT_SETTINGS, Model
from stencilmart.audience.templated import run_templated_job
from stencilmart.plans.audit import AuditLog
from stencilmart.plans.parameters import ParameterError, write_parameters
from stencilmart.plans.scripts import StepFailedError
from stencilmart.sources.dataset import SchemaError, load_folder_tables
from stencilmart.sources.tables import Table
from stencilmart.templates.job import TemplateError
from tests.odd_tables import (
    HOT_ITEM,
    INVALID_IDS,
    RUN_DATE,
    generate_edge_case_rows,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_queued_as_requested,
    assert_rows,
    collect_sorted_rows,
)


@pytest.fixture
def job(family, odd):
    job = ScoringJob(family.with_prefix("home_"), DEFAULT_SETTINGS, odd)
    job.queue.create(odd["work_queue"])
    return job


@pytest.fixture
def scoring(odd):
    return Scoring.of_pending(odd, DEFAULT_SETTINGS)


def get_table_names(family):
    return {table.name for table in family.with_prefix("").existing_tables()}


def write_parameter_file(family, path, **overrides):
    defaults = {
        "database": family.database,
        "prefix": "p_",
        "sites": (0, 100),
        "run_date": RUN_DATE,
    }
    return write_parameters(family.spark, str(path), defaults | overrides)


def test_each_new_campaign_gets_one_unused_batch_id(spark, folder):
    tables = load_folder_tables(spark, folder)
    existing_batches = collect_sorted_rows(tables["campaign_batches"])
    requested_keys = {
        row[:3] for row in collect_sorted_rows(tables["campaign_requests"])
    }
    batches_df = queries.register_batches(spark, folder)
    assert_rows(batches_df.where("NOT is_new").drop("is_new"), existing_batches)
    new_keys = requested_keys - {
        (name, concept, day) for _, name, concept, _, day in existing_batches
    }
    expected = [(name, concept, RUN_DATE, day) for name, concept, day in new_keys]
    assert_rows(batches_df.where("is_new").drop("batch_id", "is_new"), expected)
    assert batches_df.select("batch_id").dropna().distinct().count() == len(
        existing_batches
    ) + len(new_keys)


def test_requests_are_queued_under_their_campaigns(spark, folder):
    queued_df = queries.enqueue_attributes(spark, folder)
    assert_queued_as_requested(queued_df, folder)
    assert_rows(
        queued_df.select("nature", "model_version", "status").distinct(),
        [("prob", "v2", 0)],
    )


def test_full_job_scores_updated_queue_and_is_idempotent(family, odd_folder, tmp_path):
    set_up_database(family, odd_folder)
    input_tables = get_table_names(family)
    input_rows = generate_edge_case_rows(seed=1)
    job = ScoringJob(family.with_prefix("home_"), DEFAULT_SETTINGS)
    audience_df = job.run()
    assert get_table_names(family) - input_tables == {
        "home_audience",
        "home_leaf_quarantine",
    }

    queued_keys = {row[:3] for row in collect_sorted_rows(job.queue.read())}
    new_keys = queued_keys - {row[:3] for row in input_rows["work_queue"]}
    input_rows["work_queue"] += [(*key, "prob", "v2", 0) for key in new_keys]
    assert_matches_sql(
        audience_df, expected_sql.BATCH_AUDIENCE, write_tables(tmp_path, input_rows)
    )

    output_tables = [
        job.queue,
        job.batches,
        job.quarantine,
        get_audience_table(job.family),
    ]
    rows_before = [collect_sorted_rows(table.read()) for table in output_tables]
    ScoringJob(job.family, DEFAULT_SETTINGS).run()
    assert [collect_sorted_rows(table.read()) for table in output_tables] == rows_before


def test_claim_blocks_concurrent_runs_and_quarantines_invalid_leaf_ids(
    job, odd, caplog
):
    claimed_df = job.claim()
    assert {row.attr_value for row in job.quarantine.read().collect()} == set(
        INVALID_IDS
    )
    assert job.queue.read().where("status = 0 AND trim(attr_type) = 'leaf'").isEmpty()
    assert not claimed_df.isEmpty()
    with pytest.raises(ClaimHeldError):
        ScoringJob(job.family.with_prefix("other_"), DEFAULT_SETTINGS, odd).run()
    job.clean_up()
    assert job.claim().isEmpty()
    assert "nothing to claim" in caplog.text


@pytest.mark.parametrize("published", ["false", "batch_id < 5", "true"])
def test_recovery_result_is_independent_of_failure_point(
    job, odd, odd_folder, published
):
    job.publish(job.claim().where(published))
    expected = (
        f"{expected_sql.build_scoring_ctes(statuses='0, 2')} SELECT * FROM audience"
    )
    for _ in range(2 if published == "true" else 1):
        audience_df = ScoringJob(job.family, DEFAULT_SETTINGS, odd).run(
            recover=True, intake=False
        )
        assert_matches_sql(audience_df, expected, odd_folder)
    assert get_table_names(job.family) == {
        "work_queue",
        "home_audience",
        "home_leaf_quarantine",
    }


def test_adding_targets_to_batch_preserves_existing_members(job, odd_folder):
    claimed_df = job.claim()
    job.publish(claimed_df.where("target_id < 6"))
    job.publish(claimed_df.where("target_id >= 6"))
    audience_df = get_audience_table(job.family).read().select(*AUDIENCE_COLUMNS)
    assert_matches_sql(audience_df, expected_sql.BATCH_AUDIENCE, odd_folder)


def test_completed_batch_with_new_target_recovers_from_interrupted_run(
    family, odd, frame
):
    def make_pending_queue(*targets):
        return frame(
            "work_queue", *((1, "leaf", str(t), "prob", "v2", 0) for t in targets)
        )

    first_target, second_target, *_ = sorted(
        {row.target_id for row in odd["related_categories"].collect()}
    )
    job = ScoringJob(family, DEFAULT_SETTINGS, odd)
    job.queue.create(make_pending_queue(first_target))
    assert not job.run(intake=False).isEmpty()
    job.queue.append(make_pending_queue(second_target))
    interrupted_job = ScoringJob(family, replace(DEFAULT_SETTINGS, sites=(7,)), odd)
    interrupted_job.publish(interrupted_job.claim())
    recovered_df = ScoringJob(family, DEFAULT_SETTINGS, odd).run(
        recover=True, intake=False
    )
    expected_scoring = Scoring.of_pending(
        {**odd, "work_queue": make_pending_queue(first_target, second_target)},
        DEFAULT_SETTINGS,
    )
    assert_rows(recovered_df, expected_scoring.audience())


def test_input_schema_mismatch_fails_job(family, odd_folder):
    set_up_database(family, odd_folder, writable=False)
    family.table("cohort_users").drop()
    family.table("cohort_users").ensure("user_id string")
    with pytest.raises(
        SchemaError, match="cohort_users: user_id should be bigint but is string"
    ):
        ScoringJob(family, DEFAULT_SETTINGS)


@pytest.mark.parametrize("site", [0, 7])
def test_conflicting_listings_are_rejected(scoring, frame, site):
    listings_df = frame(
        "listings", (HOT_ITEM, 3, 0, RUN_DATE), (HOT_ITEM, 4, site, RUN_DATE)
    )
    with pytest.raises(PySparkException, match="conflicting rows"):
        scoring.with_tables(listings=listings_df).ranked_activity(["bid"]).collect()


def test_parameter_file_can_reference_saved_model(spark, family, tmp_path):
    model = Model(-1.5, dict.fromkeys(FEATURES, 1e-7))
    model_path = str(tmp_path / "model")
    Model().save(spark, model_path)
    model.save(spark, model_path)
    path = write_parameter_file(
        family, tmp_path / "run.tsv", model=model_path, max_rank=7
    )
    expected = family.with_prefix("p_"), replace(
        DEFAULT_SETTINGS, model=model, max_rank=7
    )
    assert read_job_parameters(spark, path) == expected


def test_backfill_resumes_and_reprocesses_individual_dates(scoring, family, odd_folder):
    history_table = family.table("history")
    start_date = date(2025, 4, 25)

    def list_start_date_files():
        return collect_sorted_rows(
            history_table.read_partitions([(start_date,)])
            .select("_metadata.file_path")
            .distinct()
        )

    variants.backfill(
        replace(scoring, claim=scoring.claim.limit(0)),
        history_table,
        start_date,
        start_date,
    )
    assert not history_table.partitions()
    variants.backfill(scoring, history_table, start_date, start_date)
    original_files = list_start_date_files()
    variants.backfill(scoring, history_table, start_date, RUN_DATE, dates_per_pass=4)
    assert list_start_date_files() == original_files
    reprocessed_df = variants.backfill(
        scoring, history_table, start_date, start_date, redo=True
    )
    assert list_start_date_files() != original_files
    assert_matches_sql(reprocessed_df, expected_sql.AUDIENCE_HISTORY, odd_folder)


def test_merge_syncs_stored_audience_and_is_idempotent(family, frame):
    schema = "batch_id bigint, user_id bigint, prob_score double"
    table = get_audience_table(family)
    old_df = frame(schema, (None, 1, 0.5), (None, 2, 0.5), (7, 1, 0.5), (8, 1, 0.0))
    table.replace_partitions(old_df)
    new_df = frame(schema, (None, 1, 0.25), (8, 1, 0.0), (9, 3, 1.0))
    refresh.merge_audience(table, new_df, family.table("changes"))
    assert_rows(table.read().select(*AUDIENCE_COLUMNS), new_df)
    rerun_changes_df = refresh.merge_audience(table, new_df, family.table("changes"))
    assert_rows(rerun_changes_df.select("change").distinct(), [("same",)])


@pytest.mark.parametrize("catalog_stays_down", [False, True])
def test_merge_recovers_from_failure_between_partition_swaps(
    family, frame, monkeypatch, catalog_stays_down
):
    schema = "batch_id bigint, user_id bigint, prob_score double"
    table = get_audience_table(family)
    old_df = frame(schema, (None, 1, 0.5), (7, 1, 0.5))
    new_df = frame(schema, (None, 1, 0.25), (7, 1, 0.75), (9, 1, 1.0))
    table.replace_partitions(old_df)
    attempts = []

    def fail_after_first_partition(self, paths, original_move=Table._move_partitions):
        attempts.append(paths)
        if len(attempts) > 1 and not catalog_stays_down:
            return original_move(self, paths)
        original_move(self, dict([*paths.items()][: len(attempts) == 1]))
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_move_partitions", fail_after_first_partition)
        refresh.merge_audience(table, new_df, family.table("changes"))
    if not catalog_stays_down:
        assert_rows(table.read().select(*AUDIENCE_COLUMNS), old_df)
    changes_df = refresh.merge_audience(table, new_df, family.table("changes"))
    expected = [(None, 0.5, "changed"), (7, 0.5, "changed"), (9, None, "added")]
    assert_rows(changes_df.select("batch_id", "old_score", "change"), expected)
    assert_rows(table.read().select(*AUDIENCE_COLUMNS), new_df)


def test_invalid_requests_are_quarantined(spark, odd_folder, query_database):
    verdicts_df = queries.validate_requests(spark, odd_folder)
    quarantined_df = query_database.table("request_quarantine").read()
    assert not quarantined_df.isEmpty()
    assert_rows(quarantined_df, verdicts_df.where("verdict NOT IN ('ok', 'not_leaf')"))


def test_late_arriving_rows_update_stored_scores(scoring, family):
    cutoff = datetime(2025, 5, 1)
    corrections_table = family.table("corrections")
    table = refresh.store_scores(
        refresh.get_scoring_as_of(scoring, cutoff), family.table("scores")
    )
    refresh.rescore_late_rows(scoring, table, cutoff, corrections_table)
    assert_rows(
        table.read().drop("shard"), scoring.scores().select(*refresh.SCORE_COLUMNS)
    )
    assert refresh.rescore_late_rows(
        scoring, table, cutoff, corrections_table
    ).isEmpty()


def test_template_is_reusable_with_different_config_files(
    spark, family, odd_folder, tmp_path
):
    set_up_database(family, odd_folder, writable=False)
    input_tables = get_table_names(family)
    work_dir = str(tmp_path / "work")
    run_templated_job(
        spark, write_parameter_file(family, tmp_path / "first.tsv"), work_dir
    )

    repeat_files = [tmp_path / "browse.tsv", tmp_path / "bid.tsv"]
    for path in repeat_files:
        path.write_text(
            "rank\tcolumn\n" + "".join(f"{r}\t{path.stem}_{r}\n" for r in (1, 2, 3))
        )
    param_file = write_parameter_file(
        family, tmp_path / "other.tsv", sites=(0, 7), run_date="2025-04-29"
    )
    audience_df = run_templated_job(
        spark, param_file, work_dir, [str(path) for path in repeat_files]
    )
    ctes = expected_sql.build_scoring_ctes("2025-04-29", "0, 7", max_rank=3)
    assert_matches_sql(audience_df, f"{ctes} SELECT * FROM audience", odd_folder)
    assert get_table_names(family) - input_tables == {"p_sql_audience"}
    assert_rows(
        AuditLog(spark, f"{work_dir}/log").read().select("status").distinct(), [("ok",)]
    )


def test_template_applies_or_rejects_every_parameter(
    spark, family, odd, odd_folder, tmp_path
):
    set_up_database(family, odd_folder, writable=False)
    Model(-1.5, dict(zip(FEATURES, (0.5, -0.25, 1e-5, 2.0)))).save(
        spark, f"{tmp_path}/model"
    )
    overrides = {"browse_days": 3, "bid_days": 20, "purchase_days": 2, "max_rank": 4}
    param_file = write_parameter_file(
        family, tmp_path / "run.tsv", model=f"{tmp_path}/model", **overrides
    )
    expected_df = Scoring.of_pending(
        odd, read_job_parameters(spark, param_file)[1]
    ).audience()
    assert_rows(run_templated_job(spark, param_file, str(tmp_path)), expected_df)
    invalid_rank_file = write_parameter_file(family, tmp_path / "deep.tsv", max_rank=11)
    with pytest.raises(ParameterError, match="end at rank 10"):
        run_templated_job(spark, invalid_rank_file, str(tmp_path))


@pytest.mark.parametrize(
    ("value", "error"), [("${typo}", TemplateError), ("x", StepFailedError)]
)
def test_invalid_template_leaves_no_tables(spark, family, tmp_path, value, error):
    template = tmp_path / "job.sql"
    staging_ddl = "CREATE TABLE ${database}.t_${run_id} (a INT) USING parquet"
    template.write_text(f"{staging_ddl}; SELECT {value}")
    param_file = write_parameter_file(family, tmp_path / "run.tsv")
    with pytest.raises(error):
        run_templated_job(spark, param_file, str(tmp_path), template_file=str(template))
    assert not get_table_names(family)
