"""Tests for exactly-once extract ingestion and incremental updates."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from stencilmart.sources.tsv import write_tsv
from stencilmart.warehouse import daily_counts, queries
from stencilmart.warehouse.daily_counts import DailyCounts, Increment, IncrementError
from stencilmart.warehouse.ingest import (
    REQUIRED_COLUMNS,
    load_browses,
    build_load_report,
)
from tests.support import assert_rows

HEADER = "user_id\titem_id\tcategory_id\tbrowse_date\tsite\tloaded_at\n"
DAY = date(2025, 4, 30)


@pytest.fixture
def load(family, tmp_path):
    def run_load():
        tables = family.table("browses"), family.table("quarantine")
        load_browses(str(tmp_path / "in"), *tables, str(tmp_path / "checkpoint"))
        return tables

    return run_load


def test_load_preserves_rows_and_is_idempotent(odd, load, tmp_path):
    browses_df = odd["browses"]
    write_tsv(browses_df, str(tmp_path / "in"))
    load()
    loaded_df, quarantine_df = (
        table.read().select(*browses_df.columns) for table in load()
    )
    assert_rows(loaded_df, browses_df.dropna(subset=REQUIRED_COLUMNS))
    assert_rows(loaded_df.union(quarantine_df), browses_df)


def test_invalid_rows_are_quarantined_with_reason(load, tmp_path):
    # The corrupt rows are synthetic test data.
    valid_row = "1\t\t3\t2025-04-30\t0\t2025-04-30T10:00:00\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.tsv").write_text(
        HEADER + valid_row + valid_row[1:] + "x" + valid_row + "1\t2\n"
    )
    load()
    (tmp_path / "in/b.tsv").write_text(HEADER + valid_row)
    target, quarantine = load()
    expected = [
        ("no user_id", None),
        ("unparsable", "x" + valid_row.strip()),
        ("unparsable", "1\t2"),
    ]
    assert_rows(quarantine.read().select("reason", "raw_line"), expected)
    assert_rows(
        build_load_report(target, quarantine), [(DAY, 2, 2, 1), (None, 0, 1, 0)]
    )


def test_loads_with_separate_checkpoints_append_to_same_table(family, frame, tmp_path):
    tables = (family.table("browses"), family.table("quarantine"))
    row = (1, 1, 3, DAY, 0, None)
    for name, row_count in {"first": 3, "second": 1}.items():
        write_tsv(frame("browses", *[row] * row_count), f"{tmp_path}/{name}")
        load_browses(f"{tmp_path}/{name}", *tables, f"{tmp_path}/{name}_checkpoint")
    assert tables[0].read().count() == 4


def test_column_stats_are_stored_in_catalog(spark, odd, odd_folder, query_database):
    queries.column_stats(spark, odd_folder)
    stats_df = spark.sql(
        f"DESCRIBE EXTENDED {query_database.table('browses').sql_name} site"
    )
    [expected_min] = odd["browses"].selectExpr("string(min(site))").first()
    assert dict(stats_df.collect())["min"] == expected_min


def test_load_fails_on_header_mismatch(load, tmp_path):
    (tmp_path / "in").mkdir()
    bad_header = HEADER.replace("user_id\titem_id", "item_id\tuser_id")
    (tmp_path / "in/a.tsv").write_text(
        bad_header + "1\t2\t3\t2025-04-30\t0\t2025-04-30T10:00:00\n"
    )
    with pytest.raises(StreamingQueryException, match="FAILED_READ_FILE"):
        load()


def test_increments_apply_exactly_once_despite_retries_and_failures(
    family, frame, monkeypatch
):
    noon = datetime(2025, 4, 30, 12)
    midnight = datetime(2025, 5, 1)
    browses_df = frame(
        "browses", *[(1, 1, 3, DAY, 0, ts) for ts in (noon, noon, midnight)]
    )
    counts = DailyCounts(family.table("t"))
    early_increment = Increment(until=midnight)
    late_increment = Increment(since=midnight)
    counts.apply(browses_df, late_increment)
    counts.apply(browses_df, late_increment)
    with pytest.raises(IncrementError, match="applied"):
        counts.apply(browses_df, Increment(noon))

    def accumulate_then_fail(
        *args, original_accumulate=daily_counts.accumulate, **kwargs
    ):
        original_accumulate(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily_counts, "accumulate", accumulate_then_fail)
        counts.apply(browses_df, early_increment)
    assert counts.ledger() == {late_increment: True, early_increment: False}
    DailyCounts(family.table("t")).apply(browses_df, early_increment)
    assert counts.ledger() == {late_increment: True, early_increment: True}
    assert_rows(counts.read(), [(1, 3, DAY, 0, 3, midnight)])
