"""The daily scoring job: ingest requests, claim pending targets and publish audiences.

The input, queue and claim tables are shared across the database. The audience, quarantine and
staging tables use the run's prefix. Every step is idempotent, and batches are marked done only
after their audience is published, so an interrupted run can always be completed with
``run(recover=True)``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stencilmart.audience import queue
from stencilmart.audience.intake import QUEUE_KEY, ingest_requests
from stencilmart.audience.scoring import (
    AUDIENCE_COLUMNS,
    AUDIENCE_SCHEMA,
    Scoring,
    get_best_score_per_batch,
)
from stencilmart.audience.settings import Model, Settings
from stencilmart.audience.signals import RelatedLists, filter_related_by_claim
from stencilmart.operators.joins import null_safe_semi_join, null_safe_anti_join
from stencilmart.plans.parameters import (
    parse_date,
    parse_int_list,
    read_bindings,
    parse_typed_bindings,
)
from stencilmart.session import run_concurrently
from stencilmart.sources.dataset import (
    Tables,
    load_database_tables,
    load_folder_tables,
    create_local_df,
)
from stencilmart.sources.tables import (
    TableFamily,
    Partition,
    Table,
    validate_identifier,
    validate_prefix,
)

log = logging.getLogger(__name__)

MUTABLE_INPUTS = ("campaign_batches", "work_queue")
INPUTS = (
    *MUTABLE_INPUTS,
    "campaign_requests",
    "related_categories",
    "cohort_users",
    "browses",
    "bids",
    "listings",
    "purchases",
)

RUN_PARAMETERS = {
    "database": validate_identifier,
    "prefix": validate_prefix,
    "sites": parse_int_list,
    "run_date": parse_date,
}
OPTIONAL_PARAMETERS = {
    "browse_days": int,
    "bid_days": int,
    "purchase_days": int,
    "max_rank": int,
    "model": str,
}


class ClaimHeldError(RuntimeError):
    """Raised when another run has claimed the queue and has not finished."""


def read_job_parameters(spark: SparkSession, path: str) -> tuple[TableFamily, Settings]:
    """Read a run's parameter file.

    ``database``, ``prefix``, ``sites`` and ``run_date`` are required. ``browse_days``,
    ``bid_days``, ``purchase_days``, ``max_rank`` and ``model`` (a saved model's path) are optional.
    """
    return parse_job_parameters(spark, read_bindings(spark, path))


def parse_job_parameters(
    spark: SparkSession, bindings: Sequence[tuple[str, str]]
) -> tuple[TableFamily, Settings]:
    """Parse a parameter file's bindings into a table family and settings."""
    params = parse_typed_bindings(
        bindings, RUN_PARAMETERS | OPTIONAL_PARAMETERS, OPTIONAL_PARAMETERS
    )
    family = TableFamily(spark, params.pop("database"), params.pop("prefix"))
    if "model" in params:
        params["model"] = Model.load(spark, params["model"])
    return family, Settings(**params)


def load_validated_inputs(family: TableFamily) -> Tables:
    """Load all input tables up front, so a schema mismatch fails the run before any write."""
    tables = load_database_tables(family.spark, family.database)
    return {name: tables[name] for name in INPUTS}


def set_up_database(family: TableFamily, input_dir: str, writable: bool = True) -> None:
    """Register a directory of Parquet tables as the job's input.

    Tables are read in place. If ``writable``, the tables that the job modifies are copied instead.
    """
    shared_family = family.with_prefix("")
    tables = load_folder_tables(family.spark, input_dir)

    def register_table(name: str) -> Table:
        if writable and name in MUTABLE_INPUTS:
            return shared_family.table(name).create(tables[name])
        return shared_family.table(name).attach(f"{input_dir}/{name}.parquet")

    run_concurrently(family.spark, (partial(register_table, name) for name in INPUTS))


def stage_related(
    related: DataFrame, claim: DataFrame, staging_table: Table
) -> DataFrame:
    """Stage and return the distinct related-category rows for the claimed targets."""
    staged = staging_table.replace(
        filter_related_by_claim(related, claim).distinct()
    ).read()
    if staged.isEmpty():
        log.warning("no claimed target has related categories; nobody will be scored")
    return staged


def get_audience_table(family: TableFamily) -> Table:
    """Get or create the audience table, partitioned so each batch can be overwritten separately."""
    return family.table("audience").ensure(AUDIENCE_SCHEMA, ["batch_id"])


def get_claimed_partitions(claim: DataFrame) -> set[Partition]:
    """Return the partitions of :func:`get_audience_table` covered by ``claim``."""
    return set(map(tuple, claim.selectExpr("string(batch_id)").distinct().collect()))


def build_unclaimed_scoring(
    family: TableFamily, settings: Settings, batch_ids: Sequence[int] = ()
) -> Scoring:
    """Build a scoring without modifying the queue, for backfills, other markets and model training.

    It covers all targets of ``batch_ids``, regardless of status. If ``batch_ids`` is empty, it
    covers the pending targets and the batches that the family has already published.
    """
    tables = load_validated_inputs(family)
    audience_table = family.table("audience")
    queue_df = tables["work_queue"]
    requested_partitions = [(str(batch_id),) for batch_id in batch_ids]
    partitions = requested_partitions or (
        audience_table.partitions() if audience_table.exists() else []
    )
    batches = create_local_df(family.spark, partitions, "id string").selectExpr(
        "bigint(id) AS batch_id"
    )
    claim = queue.extract_leaf_targets(
        null_safe_semi_join(queue_df, batches, ["batch_id"]), "batch_id"
    )
    if not requested_partitions:
        claim = claim.union(queue.get_claimable_targets(queue_df))
    return Scoring.of_claim(tables, settings, claim.distinct())


class ScoringJob:
    """A single run against a database's work queue. :meth:`run` executes the steps in order."""

    def __init__(
        self, family: TableFamily, settings: Settings, tables: Tables | None = None
    ) -> None:
        shared_family = family.with_prefix("")
        self.family = family
        self.settings = settings
        self.tables = load_validated_inputs(family) if tables is None else tables
        self.batches = shared_family.table("campaign_batches")
        self.queue = shared_family.table("work_queue")
        self.claimed = shared_family.table("work_queue_claim")
        self.related = family.table("stage_related")
        self.earlier = family.table("stage_earlier_members")
        self.quarantine = family.table("leaf_quarantine")
        self._holds_lock = False

    def run(self, recover: bool = False, intake: bool = True) -> DataFrame:
        """Run the job end to end and return the audience table.

        With ``recover``, take over the claim of a run that is known to have stopped, including all
        rows still marked as claimed. With ``intake=False``, process the queue without ingesting
        new requests.
        """
        self._lock(recover)
        if intake:
            requests = self.tables["campaign_requests"]
            ingest_requests(requests, self.batches, self.queue, self.settings)
        claim = self.claim(recover)
        self.publish(claim, replace=recover)
        self.complete()
        self.clean_up()
        return get_audience_table(self.family).read().select(*AUDIENCE_COLUMNS)

    def claim(self, recover: bool = False) -> DataFrame:
        """Persist the claim and snapshot its batches' audiences before marking queue rows claimed.

        Leaf rows that cannot be parsed are quarantined.
        """
        self._lock(recover)
        statuses = (queue.PENDING, queue.CLAIMED) if recover else (queue.PENDING,)
        queue_df = self.queue.read()
        self.claimed.replace(queue.get_claimable_targets(queue_df, statuses))
        claim = self.claimed.read()
        unparseable_leaves = queue.find_unparseable_leaves(queue_df, statuses)
        tasks = [
            partial(self._set_aside, unparseable_leaves),
            partial(self._note_members, claim),
        ]
        is_empty, *_ = run_concurrently(self.family.spark, [claim.isEmpty, *tasks])
        self.queue.replace(queue.mark_claimed(queue_df))
        if is_empty:
            log.warning("nothing to claim in %s", self.queue.sql_name)
        return claim

    def publish(self, claim: DataFrame, replace: bool = False) -> None:
        """Score the batches in ``claim`` and write their audiences.

        If a published batch has since gained targets, the new scores are merged with its existing
        members, keeping each user's higher score. With ``replace``, they are merged with the
        snapshot taken at claim time instead, discarding anything an interrupted run has published.
        """
        audience_table = get_audience_table(self.family)
        claimed_partitions = get_claimed_partitions(claim)
        related_lists = RelatedLists(
            stage_related(self.tables["related_categories"], claim, self.related)
        )
        audience = Scoring(self.tables, self.settings, claim, related_lists).audience()
        if replace:
            snapshot = null_safe_semi_join(
                self.earlier.read().dropna(subset="user_id"), claim, ["batch_id"]
            )
            audience = get_best_score_per_batch(audience.unionByName(snapshot))
        elif existing_partitions := audience_table.partitions() & claimed_partitions:
            audience = get_best_score_per_batch(
                audience.unionByName(
                    audience_table.read_partitions(existing_partitions)
                )
            )
        audience_table.replace_partitions(audience, also=claimed_partitions)

    def complete(self) -> None:
        """Commit the published audiences by dropping the snapshot, then mark claimed batches done."""
        self.earlier.drop()
        self.queue.replace(queue.mark_done(self.queue.read(), self.claimed.read()))

    def clean_up(self) -> None:
        """Drop the staging tables, then release the claim as the final step."""
        self.earlier.drop()
        self.related.drop()
        self.claimed.drop()
        self._holds_lock = False

    def _lock(self, recover: bool) -> None:
        """Acquire the lock by creating an empty claim table, which blocks other runs until dropped."""
        if not (recover or self._holds_lock):
            for table in (self.claimed, self.related):
                if table.exists():
                    raise ClaimHeldError(
                        f"{table.sql_name} exists: another run is active, or has to be recovered"
                    )
            self.claimed.create_empty("batch_id bigint, target_id bigint")
        self._holds_lock = True

    def _note_members(self, claim: DataFrame) -> None:
        """Snapshot the members of each claimed batch, unless an interrupted run already did.

        A sentinel row with a null ``user_id`` marks each batch as captured, even if it is empty.
        """
        snapshot = claim.selectExpr(
            "batch_id", "bigint(null) AS user_id", "double(null) AS prob_score"
        )
        audience_table = self.family.table("audience")
        if audience_table.exists():
            snapshot = snapshot.unionByName(
                audience_table.read_partitions(get_claimed_partitions(claim))
            )
        if self.earlier.exists():
            existing = self.earlier.read()
            snapshot = existing.union(
                null_safe_anti_join(
                    snapshot, existing.where("user_id IS NULL"), ["batch_id"]
                )
            )
        self.earlier.replace(snapshot)

    def _set_aside(self, unparseable_leaves: DataFrame) -> None:
        if self.quarantine.exists():
            self.quarantine.append(
                null_safe_anti_join(
                    unparseable_leaves, self.quarantine.read(), QUEUE_KEY
                )
            )
        else:
            self.quarantine.create(unparseable_leaves)


def run_scoring_job(
    spark: SparkSession, parameter_file: str, recover: bool = False, intake: bool = True
) -> DataFrame:
    """Run the job configured by ``parameter_file``; see :func:`read_job_parameters`."""
    return ScoringJob(*read_job_parameters(spark, parameter_file)).run(recover, intake)
