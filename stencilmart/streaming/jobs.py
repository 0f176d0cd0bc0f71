"""Registry of streaming jobs, each wired to its input folders and output tables in one family."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stencilmart.audience.scoring import Scoring
from stencilmart.audience.settings import Settings
from stencilmart.sources.dataset import Tables
from stencilmart.sources.tables import TableFamily
from stencilmart.streaming import audience, conversions, counts, rendering
from stencilmart.streaming.runner import StreamConfig, read_input_stream


@dataclass(frozen=True)
class StreamingJobs:
    """Starts streaming jobs over the Parquet files that arrive in ``<inbox>/<table name>``.

    ``tables`` supplies the static inputs. Each job writes to the table of the same name in
    ``family`` and checkpoints to ``<checkpoints>/<job name>``, resuming from there on restart.
    """

    family: TableFamily
    settings: Settings
    tables: Tables
    inbox: str
    checkpoints: str
    interval: str | None = None
    max_files: int | None = None

    def daily_browse_counts(self) -> StreamingQuery:
        """Count total and late-arriving browses per day, site and category."""
        name = "daily_browse_counts"
        browses = self._stream("browses")
        table = self.family.table(name)
        return counts.count_daily_browses(browses, table, self._progress(name))

    def bid_counts(self) -> StreamingQuery:
        """Count bids per cohort user and category."""
        name = "bid_counts"
        return counts.count_cohort_bids(
            self._stream("bids"),
            self.tables,
            self.settings,
            self.family.table(name),
            self._progress(name),
        )

    def recent_buyers(self) -> StreamingQuery:
        """Maintain the rolling campaign suppression list of recent buyers."""
        name = "recent_buyers"
        purchases = self._stream("purchases")
        table = self.family.table(name)
        return counts.track_recent_buyers(
            purchases, self.settings, table, self._progress(name)
        )

    def live_audience(self) -> StreamingQuery:
        """Maintain the audiences for pending campaign batches."""
        name = "live_audience"
        return audience.maintain_audience(
            {source: self._stream(source) for source in audience.EVENT_LOGS},
            Scoring.of_pending(self.tables, self.settings),
            self.family.table(f"{name}_facts"),
            self.family.table(name),
            self._progress(name),
        )

    def request_intake(self) -> StreamingQuery:
        """Ingest requests into the shared campaign batch and work queue tables.

        Must not run while a scoring job is modifying those tables.
        """
        shared_tables = self.family.with_prefix("")
        return audience.ingest_request_stream(
            self._stream("campaign_requests"),
            shared_tables.table("campaign_batches"),
            shared_tables.table("work_queue"),
            self.settings,
            self._progress("request_intake"),
        )

    def browse_conversions(self) -> StreamingQuery:
        """Match purchases to the browses that preceded them."""
        name = "browse_conversions"
        return conversions.match_conversions(
            self._stream("browses"),
            self._stream("purchases"),
            self.settings,
            self.family.table(f"{name}_days"),
            self.family.table(name),
            self._progress(name),
        )

    def rendered_scripts(self) -> StreamingQuery:
        """Render one script per parameter set."""
        name = "rendered_scripts"
        param_sets = self._stream("param_sets")
        table = self.family.table(name)
        return rendering.render_param_set_stream(
            param_sets, self.tables, table, self._progress(name)
        )

    def _stream(self, table_name: str) -> DataFrame:
        return read_input_stream(
            self.family.spark, table_name, f"{self.inbox}/{table_name}", self.max_files
        )

    def _progress(self, name: str) -> StreamConfig:
        return StreamConfig(f"{self.checkpoints}/{name}", self.interval)


JOBS = {
    "daily_browse_counts": StreamingJobs.daily_browse_counts,
    "bid_counts": StreamingJobs.bid_counts,
    "recent_buyers": StreamingJobs.recent_buyers,
    "live_audience": StreamingJobs.live_audience,
    "request_intake": StreamingJobs.request_intake,
    "browse_conversions": StreamingJobs.browse_conversions,
    "rendered_scripts": StreamingJobs.rendered_scripts,
}
