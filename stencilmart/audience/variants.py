"""Score multiple runs, one per market or historical run date, in a single pass over the logs.

Each log row is tagged with a bitmask of the runs it qualifies for. The masks are merged during
aggregation, so neither the scan nor the shuffle grows with the number of runs. The runs are then
scored as separate columns and unpivoted to rows only in the final step.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, expr, lit, struct, to_date, when

from stencilmart.audience.job import get_audience_table, get_claimed_partitions
from stencilmart.audience.scoring import (
    AUDIENCE_COLUMNS,
    AUDIENCE_SCHEMA,
    Scoring,
    build_mask_feature_exprs,
    filter_requested_purchases,
)
from stencilmart.audience.settings import Model, Settings
from stencilmart.audience.signals import (
    MODEL_SIGNALS,
    PAIR_KEY,
    validate_listings,
    filter_to_cohort,
)
from stencilmart.functions.scoring import linear_score, logistic
from stencilmart.operators.joins import lookup_join
from stencilmart.operators.relational import union_all
from stencilmart.plans.parameters import parse_int_list
from stencilmart.sources.folders import ScratchFolder
from stencilmart.sources.tables import (
    TableFamily,
    Table,
    validate_identifier,
    write_parquet,
)
from stencilmart.sources.tsv import read_control_table

log = logging.getLogger(__name__)

RUNS_PER_PASS = 16


def _tag_with_run_mask(
    df: DataFrame,
    runs: Sequence[Settings],
    build_predicate: Callable[[Settings], str],
    *columns: str,
) -> DataFrame:
    """Keep rows that match any run's predicate and add a ``runs`` bitmask of the matching runs."""
    predicates = [build_predicate(run) for run in runs]
    mask_expr = " + ".join(
        f"if({predicate}, {1 << i}, 0)" for i, predicate in enumerate(predicates)
    )
    return df.where(" OR ".join(predicates)).selectExpr(
        *columns, f"{mask_expr} AS runs"
    )


def _aggregate_run_masks(events: DataFrame) -> DataFrame:
    valid_events = events.select("user_id", "category_id", "runs").dropna()
    return valid_events.groupBy("user_id", "category_id").agg(
        bit_or("runs").alias("runs")
    )


def _compute_activity(base: Scoring, runs: Sequence[Settings]) -> DataFrame:
    """Return the cohort's activity as ``(signal, user_id, category_id, runs)``, partitioned by user."""
    tables = base.tables
    validate_listings(tables)
    browses = _tag_with_run_mask(
        tables["browses"], runs, Settings.counts_browse, "user_id", "category_id"
    )
    bids = _tag_with_run_mask(
        tables["bids"], runs, Settings.counts_bid, "user_id", "item_id"
    ).dropna()
    listings = _tag_with_run_mask(
        tables["listings"], runs, Settings.counts_listing, "item_id", "category_id"
    )
    bids = lookup_join(
        bids, listings.withColumnRenamed("runs", "listed"), ["item_id"], checked=True
    )
    bids = bids.withColumn("runs", expr("runs & listed")).where("runs != 0")
    activity = union_all(
        base.lists.only_related(_aggregate_run_masks(events), signal).withColumn(
            "signal", lit(signal)
        )
        for signal, events in {"browse": browses, "bid": bids}.items()
    )
    return filter_to_cohort(activity, tables["cohort_users"])


def _exclude_recent_buyers(
    pairs: DataFrame, base: Scoring, runs: Sequence[Settings]
) -> DataFrame:
    """Clear each user-target pair's bit for the runs in which the user recently bought the target."""
    purchases = base.tables["purchases"]
    recent = _tag_with_run_mask(
        purchases, runs, Settings.counts_purchase, "user_id", "category_id"
    )
    purchase_masks = _aggregate_run_masks(
        filter_requested_purchases(recent, base.tables["campaign_requests"])
    )
    masks_by_category = expr(
        "map_from_entries(collect_list(struct(category_id, runs))) AS basket"
    )
    pairs = pairs.join(
        purchase_masks.groupBy("user_id").agg(masks_by_category), "user_id", "left"
    )
    return pairs.withColumn("runs", expr("runs & ~coalesce(basket[target_id], 0)"))


def build_run_audiences(base: Scoring, runs: Mapping[str, Settings]) -> DataFrame:
    """Score the named runs and return ``(batch_id, user_id, run, prob_score)``.

    Each run uses its own dates, sites and model. The claim and the rank limit come from ``base``.
    """
    if not 1 <= len(runs) <= RUNS_PER_PASS:
        raise ValueError(f"one pass takes 1 to {RUNS_PER_PASS} runs")
    run_settings = list(runs.values())

    def build_max_score(run_index: int, model: Model) -> Column:
        features = build_mask_feature_exprs(
            {signal: f"{signal}_{run_index}" for signal in MODEL_SIGNALS}
        )
        weights = {features[name]: weight for name, weight in model.weights.items()}
        eligible = expr(f"getbit(runs, {run_index}) = 1")
        return logistic(F.max(when(eligible, linear_score(weights, model.intercept))))

    masks = [
        expr(f"bit_or({signal} * getbit(runs, {run_index})) AS {signal}_{run_index}")
        for run_index in range(len(run_settings))
        for signal in MODEL_SIGNALS
    ]
    rank_masks = base.lists.rank_masks(MODEL_SIGNALS, base.settings.max_rank)
    ranked_activity = _compute_activity(base, run_settings).join(
        rank_masks, ["signal", "category_id"]
    )
    pairs = ranked_activity.groupBy(*PAIR_KEY).agg(expr("bit_or(runs) AS runs"), *masks)
    candidates = _exclude_recent_buyers(pairs, base, run_settings).join(
        base.batches(), "target_id"
    )
    scores = (
        struct(
            lit(name).alias("run"),
            build_max_score(run_index, run.model).alias("prob_score"),
        )
        for run_index, (name, run) in enumerate(runs.items())
    )
    members = candidates.groupBy("batch_id", "user_id").agg(
        array(*scores).alias("scores")
    )
    return members.selectExpr("batch_id", "user_id", "inline(scores)").dropna(
        subset="prob_score"
    )


def _chunk_runs(
    runs: Mapping[str, Settings], size: int
) -> Iterator[dict[str, Settings]]:
    items = list(runs.items())
    return (dict(items[start : start + size]) for start in range(0, len(items), size))


def score_markets(
    base: Scoring, family: TableFamily, markets_file: str
) -> dict[str, Table]:
    """Publish ``<prefix>audience`` for each market and return the tables keyed by market.

    ``markets_file`` is a TSV with the columns ``market``, ``prefix`` and ``sites``. A bid counts
    toward a market only if both the bid and its listing belong to that market. Only the claimed
    batches are overwritten.
    """
    spark = family.spark
    markets = read_control_table(spark, markets_file)
    prefixes = {
        validate_identifier(market["market"]): market["prefix"] for market in markets
    }
    if len(set(prefixes.values())) < len(markets):
        raise ValueError(f"{markets_file}: every market needs its own name and prefix")
    outputs = {
        name: get_audience_table(family.with_prefix(prefixes[name]))
        for name in prefixes
    }
    claimed_partitions = get_claimed_partitions(base.claim)
    runs = {
        m["market"]: replace(base.settings, sites=parse_int_list(m["sites"]))
        for m in markets
    }
    for chunk in _chunk_runs(runs, RUNS_PER_PASS):
        with ScratchFolder(spark, "markets") as scratch:
            write_parquet(build_run_audiences(base, chunk), scratch.path, ["run"])
            scored = spark.read.schema(f"{AUDIENCE_SCHEMA}, run string").parquet(
                scratch.path
            )
            for name in chunk:
                outputs[name].replace_partitions(
                    scored.where(col("run") == name), also=claimed_partitions
                )
    return outputs


def backfill(
    base: Scoring,
    history: Table,
    start_date: date,
    end_date: date,
    redo: bool = False,
    dates_per_pass: int = RUNS_PER_PASS,
) -> DataFrame:
    """Backfill audiences from ``start_date`` to ``end_date`` inclusive and return the history.

    Each run date is a partition that is registered in the catalog only once complete, so a rerun
    resumes with the missing dates. ``redo`` also overwrites completed dates. If there are no
    targets to score, no date is marked complete.
    """
    if end_date < start_date:
        raise ValueError("the last run date lies before the first")
    history.ensure(f"{AUDIENCE_SCHEMA}, run_date date", ["run_date"])
    completed = set() if redo else history.partitions()
    run_dates = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    runs = {
        str(d): replace(base.settings, run_date=d)
        for d in run_dates
        if (str(d),) not in completed
    }
    if base.claim.isEmpty():
        log.warning("no targets to backfill; %s stays as it is", history.sql_name)
        runs.clear()
    for chunk in _chunk_runs(runs, dates_per_pass):
        audiences = build_run_audiences(base, chunk).withColumn(
            "run_date", to_date("run")
        )
        history.replace_partitions(audiences, also=[(day,) for day in chunk])
    return history.read().select("run_date", *AUDIENCE_COLUMNS)
