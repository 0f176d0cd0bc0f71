"""Tests that streaming jobs match batch semantics after every micro-batch, including replays."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from stencilmart.audience.scoring import AUDIENCE_COLUMNS, Scoring
from stencilmart.audience.settings import DEFAULT_SETTINGS
from stencilmart.sources.dataset import SCHEMAS
from stencilmart.streaming import audience, conversions, counts, journal, rendering
from stencilmart.streaming.journal import Journal
from stencilmart.streaming.runner import StreamConfig, read_input_stream
from tests.support import assert_rows, get_physical_plan

LOADED_AT = datetime(2025, 5, 1)


def april_date(day: int) -> date:
    return date(2025, 3, 31) + timedelta(days=day)


class FailBeforeCommit(StreamConfig):
    """Stream config that fails after processing a micro-batch, forcing a replay on restart."""

    def start(self, stream, process_batch, *args, **kwargs):
        def process_then_fail(micro_batch):
            process_batch(micro_batch)
            raise InterruptedError("stopped on purpose")

        return super().start(stream, process_then_fail, *args, **kwargs)


class StreamHarness:
    """Manage a source directory for each input table and a checkpoint scoped to one test."""

    def __init__(self, spark, frame, root):
        self._spark = spark
        self._frame = frame
        self._root = root
        self._numbers = count()

    def stream(self, table):
        (self._root / table).mkdir(exist_ok=True)
        return read_input_stream(self._spark, table, str(self._root / table))

    def deliver(self, start_query, stop_once=False, **rows_by_table):
        for table, rows in rows_by_table.items():
            path = self._root / table / str(next(self._numbers))
            self._frame(table, *rows).coalesce(1).write.parquet(str(path))
        checkpoint = str(self._root / "checkpoint")
        if stop_once:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_query(FailBeforeCommit(checkpoint)).awaitTermination()
        start_query(StreamConfig(checkpoint)).awaitTermination()


@pytest.fixture
def feed(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "SEGMENTS_PER_TIER", 2)
    return StreamHarness(spark, frame, tmp_path)


def test_daily_counts_include_late_rows_and_null_keys(feed, family):
    def start_query(config):
        return counts.count_daily_browses(
            feed.stream("browses"), family.table("t"), config
        )

    on_time_row = (1, 1, 3, april_date(30), 0, LOADED_AT)
    null_key_row = (1, 1, None, None, None, LOADED_AT)
    feed.deliver(start_query, browses=[on_time_row, null_key_row])
    feed.deliver(
        start_query,
        stop_once=True,
        browses=[null_key_row, (1, 1, 3, april_date(-400), 0, LOADED_AT)],
    )
    expected = [
        (april_date(30), 0, 3, 1, 0),
        (None, None, None, 2, 0),
        (april_date(-400), 0, 3, 1, 1),
    ]
    assert_rows(family.table("t").read().drop("month"), expected)


def test_bid_counts_accumulate_exactly_once(feed, family, frame, tmp_path):
    tables = {
        "listings": frame(
            "listings", (5, 3, 0, april_date(30)), (5, 3, 0, april_date(30))
        ),
        "cohort_users": frame("cohort_users", (1,), (1,)),
    }

    def start_query(config):
        bid_stream = feed.stream("bids")
        return counts.count_cohort_bids(
            bid_stream, tables, DEFAULT_SETTINGS, family.table("t"), config
        )

    def make_bid(user_id, item_id, day):
        return user_id, item_id, april_date(day), 0, april_date(30), LOADED_AT

    feed.deliver(
        start_query,
        bids=[
            make_bid(1, 5, 20),
            make_bid(1, 5, 20),
            make_bid(2, 5, 20),
            make_bid(1, 6, 20),
        ],
    )
    feed.deliver(start_query, stop_once=True, bids=[make_bid(1, 5, 1)])
    totals_df = (
        family.table("t").read().select("user_id", "category_id", "n", "last_bid")
    )
    assert_rows(totals_df, [(1, 3, 3, april_date(20))])
    feed.deliver(start_query, stop_once=True, bids=[make_bid(1, 5, 25)])
    with pytest.raises(StreamingQueryException, match="belongs to another checkpoint"):
        start_query(StreamConfig(str(tmp_path / "another"))).awaitTermination()
    assert_rows(family.table("t").read(), [(1, 3, 4, april_date(25))])


def test_small_micro_batch_updates_large_table_incrementally(
    feed, family, spark, frame
):
    num_users = 100_000
    journal_table = family.table("t_journal")
    tables = {
        "listings": frame("listings", (5, 3, 0, april_date(30))),
        "cohort_users": spark.range(num_users).toDF("user_id"),
    }

    def start_query(config):
        bid_stream = feed.stream("bids")
        return counts.count_cohort_bids(
            bid_stream, tables, DEFAULT_SETTINGS, family.table("t"), config
        )

    def ingest_and_list_files(step):
        bids = [
            (user_id, 5, april_date(20), 0, april_date(30), LOADED_AT)
            for user_id in range(0, num_users, step)
        ]
        feed.deliver(start_query, bids=bids)
        files_df = journal_table.read().select(
            "_metadata.file_path", "_metadata.file_size"
        )
        return set(files_df.distinct().collect())

    files_before = ingest_and_list_files(step=1)
    files_after = ingest_and_list_files(step=num_users // 100)
    assert files_before < files_after
    assert sum(size for _, size in files_after - files_before) < 0.02 * sum(
        size for _, size in files_before
    )
    assert_rows(
        family.table("t").read().groupBy("n").count(), [(1, num_users - 100), (2, 100)]
    )


def test_journal_compacts_by_tier_and_pushes_down_key_filter(
    family, frame, monkeypatch
):
    monkeypatch.setattr(journal, "SEGMENTS_PER_TIER", 2)
    fact_journal = Journal(family.table("t"), "id bigint", "id")
    keys_df = frame("id bigint", (1,), (4,))
    for micro_batch_id in range(5):
        fact_journal.record(micro_batch_id, frame("id bigint", (micro_batch_id,), (0,)))
    assert fact_journal.table.partitions() == {("2", "3"), ("0", "4")}
    assert "In(id, [1,4])" in get_physical_plan(fact_journal.history_of(keys_df, 5))
    for max_pushdown_keys in (1, 2):
        monkeypatch.setattr(journal, "_LISTED_KEYS", max_pushdown_keys)
        assert_rows(fact_journal.history_of(keys_df, 4), [(1,)])


def test_recent_buyers_expire_and_are_not_restored_by_late_rows(feed, family):
    table = family.table("t")

    def start_query(config):
        return counts.track_recent_buyers(
            feed.stream("purchases"), DEFAULT_SETTINGS, table, config
        )

    def make_purchase(user_id, day, site=0):
        return user_id, 3, april_date(day), site, LOADED_AT

    feed.deliver(
        start_query,
        purchases=[
            make_purchase(1, 1),
            make_purchase(2, 2),
            make_purchase(4, 99, site=7),
        ],
    )
    feed.deliver(start_query, stop_once=True, purchases=[make_purchase(3, 29)])
    feed.deliver(start_query, purchases=[make_purchase(1, 1), make_purchase(3, 10)])
    expected = [
        (2, 3, april_date(2), april_date(31)),
        (3, 3, april_date(29), april_date(58)),
    ]
    assert_rows(table.read(), expected)


def test_published_score_can_decrease_and_be_deleted(feed, family, frame):
    tables = {
        "work_queue": frame("work_queue", (None, "leaf", "9", "prob", "v2", 0)),
        "campaign_requests": frame(
            "campaign_requests", ("a", "b", april_date(1), "leaf", "9")
        ),
        "related_categories": frame("related_categories", (9, 6, 3, 4, None, None)),
        "listings": frame("listings", (5, 4, 0, april_date(30))),
        "cohort_users": frame("cohort_users", (1,), (2,), (3,)),
    }
    scoring = Scoring.of_pending(tables, DEFAULT_SETTINGS)
    audience_table = family.table("audience")

    def start_query(config):
        streams = {log: feed.stream(log) for log in audience.EVENT_LOGS}
        return audience.maintain_audience(
            streams, scoring, family.table("facts"), audience_table, config
        )

    def make_browse(user_id):
        return user_id, None, 3, april_date(30), 0, LOADED_AT

    def make_purchase(user_id):
        return user_id, 9, april_date(30), 0, LOADED_AT

    def assert_published(*scores):
        assert_rows(
            audience_table.read().select(*AUDIENCE_COLUMNS),
            [(None, *s) for s in scores],
        )

    feed.deliver(
        start_query,
        browses=[make_browse(1), make_browse(3)],
        purchases=[make_purchase(2)],
    )
    assert_published((1, 0.645749), (3, 0.645749))
    bid = (1, 5, april_date(30), 0, april_date(30), LOADED_AT)
    feed.deliver(start_query, stop_once=True, bids=[bid], browses=[make_browse(2)])
    assert_published((1, 0.273329), (3, 0.645749))
    feed.deliver(start_query, purchases=[make_purchase(1)])
    assert_published((3, 0.645749))


def test_campaign_split_across_micro_batches_gets_one_batch_id(feed, family):
    batches_table = family.table("batches").ensure(SCHEMAS["campaign_batches"])
    queue_table = family.table("queue").ensure(SCHEMAS["work_queue"])

    def start_query(config):
        request_stream = feed.stream("campaign_requests")
        return audience.ingest_request_stream(
            request_stream, batches_table, queue_table, DEFAULT_SETTINGS, config
        )

    first_request, second_request = (
        ("Fair", "toys", april_date(30), "leaf", value) for value in ("1", " 2 ")
    )
    feed.deliver(start_query, stop_once=True, campaign_requests=[first_request])
    feed.deliver(start_query, campaign_requests=[first_request, second_request])
    [batch] = batches_table.read().collect()
    queued_df = queue_table.read().select("batch_id", "attr_value")
    assert_rows(queued_df, [(batch.batch_id, "1"), (batch.batch_id, "2")])


def test_late_arriving_browse_is_matched_to_purchase(feed, family):
    days_table = family.table("days")
    matches_table = family.table("matches")

    def start_query(config):
        streams = feed.stream("browses"), feed.stream("purchases")
        return conversions.match_conversions(
            *streams, DEFAULT_SETTINGS, days_table, matches_table, config
        )

    def make_browses(*days):
        return [(1, None, 3, april_date(day), 0, LOADED_AT) for day in days]

    purchases = [(1, 3, april_date(day), 100, LOADED_AT) for day in (11, 11, 20, 29)]
    feed.deliver(start_query, purchases=purchases, browses=make_browses(0, 1, 1, 10))
    feed.deliver(start_query, stop_once=True, browses=make_browses(19))
    expected = [
        (april_date(11), 2, april_date(10)),
        (april_date(20), 2, april_date(19)),
        (april_date(29), 1, april_date(19)),
    ]
    assert_rows(matches_table.read(), [(1, 3, *match) for match in expected])


def test_each_param_set_is_rendered_exactly_once(feed, family, frame):
    scripts_table = family.table("scripts")
    tables = {
        "template_lines": frame("template_lines", (1, 1, "${a}")),
        "repeat_rows": frame("repeat_rows"),
    }

    def start_query(config):
        return rendering.render_param_set_stream(
            feed.stream("param_sets"), tables, scripts_table, config
        )

    feed.deliver(start_query, param_sets=[(1, 1, [("a", "x")]), (2, None, None)])
    feed.deliver(start_query, stop_once=True, param_sets=[(3, 1, [("a", "")])])
    expected = [(1, "rendered", "x\n"), (2, "no_template", None), (3, "rendered", "")]
    assert_rows(scripts_table.read().drop("delivery"), expected)
