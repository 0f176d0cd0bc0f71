"""Compare each query that has a plain SQL equivalent against DuckDB, row by row."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from stencilmart.audience import expected_sql as audience_sql
from stencilmart.audience import queries as audience
from stencilmart.modeling import expected_sql as modeling_sql
from stencilmart.modeling import queries as modeling
from stencilmart.plans import expected_sql as plans_sql
from stencilmart.plans import queries as plans
from stencilmart.templates import expected_sql as templates_sql
from stencilmart.templates import queries as templates
from stencilmart.warehouse import expected_sql as warehouse_sql
from stencilmart.warehouse import queries as warehouse
from tests.support import assert_matches_sql, lowered_size_limits, get_sample_folder


def get_reply_log_without_statements(spark, folder):
    return plans.script_reply_log(spark, folder).drop("statement")


EXPECTED_SQL = {
    audience.templated_audience_job: audience_sql.TEN_RANK_AUDIENCE,
    audience.audience_by_market: audience_sql.AUDIENCE_BY_MARKET,
    audience.audience_backfill: audience_sql.AUDIENCE_HISTORY,
    audience.validate_requests: audience_sql.REQUEST_VERDICTS,
    audience.claim_pending: audience_sql.PENDING_CLAIM,
    audience.select_related: audience_sql.RELATED_OF_PENDING,
    audience.browse_signals: audience_sql.BROWSE_SIGNALS,
    audience.bid_signals: audience_sql.BID_SIGNALS,
    audience.candidate_pairs: audience_sql.CANDIDATE_PAIRS,
    audience.signal_matrix: audience_sql.SIGNAL_MATRIX,
    audience.propensity_scores: audience_sql.PROPENSITY_SCORES,
    audience.rescore_signal_matrix: audience_sql.TEN_RANK_SCORES,
    audience.three_signal_features: audience_sql.THREE_SIGNAL_FEATURES,
    audience.suppress_buyers: audience_sql.SCORES_WITHOUT_BUYERS,
    audience.batch_audience: audience_sql.BATCH_AUDIENCE,
    audience.complete_batches: audience_sql.COMPLETED_QUEUE,
    audience.audience_refresh_merge: audience_sql.AUDIENCE_CHANGES,
    audience.late_data_rescore: audience_sql.LATE_CORRECTIONS,
    audience.browse_filter_funnel: audience_sql.BROWSE_FUNNEL,
    audience.target_coverage: audience_sql.TARGET_COVERAGE,
    audience.lookback_sensitivity: audience_sql.REACH_BY_WINDOW,
    audience.audience_summary: audience_sql.AUDIENCE_SUMMARY,
    audience.audience_reasons: audience_sql.AUDIENCE_REASONS,
    audience.audience_overlap: audience_sql.AUDIENCE_OVERLAP,
    audience.top_users_per_batch: audience_sql.TOP_USERS,
    audience.best_batch_per_user: audience_sql.BEST_BATCH_PER_USER,
    audience.audience_messages: audience_sql.AUDIENCE_MESSAGES,
    audience.widen_related_audience: audience_sql.WIDENED_AUDIENCE,
    audience.lookalike_propagation: audience_sql.LOOKALIKE_SCORES,
    modeling.score_backtest: modeling_sql.CONVERSION_BY_BAND,
    modeling.score_auc_by_target: modeling_sql.AUC_BY_TARGET,
    modeling.rank_conversion: modeling_sql.CONVERSION_BY_RANK,
    modeling.repeat_purchase_gaps: modeling_sql.PURCHASE_GAPS,
    modeling.rebuild_related_categories: modeling_sql.LEARNED_RELATED_LISTS,
    templates.render_scripts_job: templates_sql.RENDERED_SCRIPTS,
    templates.export_script_files: templates_sql.SCRIPT_FILES,
    templates.fill_placeholders: templates_sql.SUBSTITUTED_LINES,
    templates.expand_repeats: templates_sql.EXPANDED_LINES,
    templates.assemble_lines: templates_sql.ASSEMBLED_TEMPLATES,
    templates.split_statements: templates_sql.PLAIN_STATEMENTS,
    templates.split_statements_quoted: templates_sql.RUNNABLE_STATEMENTS,
    templates.read_param_files: templates_sql.PARAMETER_ENTRIES,
    templates.unbound_placeholders: templates_sql.UNRESOLVED_PLACEHOLDERS,
    templates.repeat_block_errors: templates_sql.MALFORMED_REPEATS,
    templates.script_table_lineage: templates_sql.TABLE_ACTIONS,
    templates.staging_cleanup_check: templates_sql.CLEANUP_PROBLEMS,
    templates.statement_run_levels: templates_sql.RUN_LEVELS,
    plans.param_query: plans_sql.BUSY_CATEGORIES,
    plans.param_table_family: plans_sql.DAILY_PURCHASES_BY_REGION,
    plans.spec_columns: plans_sql.USER_RECENCY,
    plans.run_script_job: plans_sql.RECENT_COHORT_PURCHASES,
    plans.typed_script_job: plans_sql.COHORT_BID_REPORTS,
    get_reply_log_without_statements: plans_sql.PURCHASE_REPORT_LOG,
    warehouse.create_distinct_table: warehouse_sql.DISTINCT_VIEWS,
    warehouse.keyed_table_join: warehouse_sql.USER_TOTALS,
    warehouse.append_activity_log: warehouse_sql.ACTIVITY_LOG,
    warehouse.fill_bid_categories: warehouse_sql.BIDS_WITH_CATEGORY,
    warehouse.user_shard_export: warehouse_sql.USER_SHARDS,
    warehouse.daily_counts_upsert: warehouse_sql.DAILY_BROWSE_COUNTS,
    warehouse.column_stats: warehouse_sql.COLUMN_PROFILES,
    warehouse.user_breadth_bands: warehouse_sql.BREADTH_BANDS,
    warehouse.contested_auction_bids: warehouse_sql.CONTESTED_BIDS,
    warehouse.bid_listing_check: warehouse_sql.BID_LISTING_STATUSES,
}


@pytest.fixture(scope="module", params=["sample", "odd_as_if_huge"])
def comparisons(request, spark, odd_folder):
    """Run the selected comparisons four at a time, since each uses only one core."""
    is_sample = request.param == "sample"
    folder = get_sample_folder("sf0.01") if is_sample else odd_folder
    cases = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    selected_queries = [
        case["query"] for case in cases if case.get("comparisons") == request.param
    ]

    def compare(query):
        assert_matches_sql(query(spark, folder), EXPECTED_SQL[query], folder)

    with nullcontext() if is_sample else lowered_size_limits(spark), ThreadPoolExecutor(
        4
    ) as pool:
        yield {query: pool.submit(compare, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_expected_sql(comparisons, query):
    comparisons[query].result()
