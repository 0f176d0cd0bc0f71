"""Helpers for comparing Spark results with DuckDB and with plain Python."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from stencilmart.operators import documents, joins
from stencilmart.session import session_option
from stencilmart.sources import text_files
from stencilmart.sources.dataset import SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DECIMAL(18,5)": "decimal(18,5)",
}
_CLOSING_DELIMITERS = {"'": "'", '"': '"', "--": "\n", "/*": "*/"}


def get_sample_folder(scale: str) -> str:
    """Return the sample data folder for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def lowered_size_limits(spark: SparkSession) -> Iterator[None]:
    """Lower all size thresholds so that small tables exercise the large-table code paths."""
    no_broadcasts = session_option(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")
    with no_broadcasts, pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_ROWS", 0)
        patch.setattr(joins, "TILE_SIDE", 8)
        patch.setattr(documents, "CHUNK_LINES", 3)
        patch.setattr(text_files, "WHOLE_FILE_BYTES", 100)
        yield


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        connection.read_parquet(files).create_view(name)
    return connection


def _row_sort_key(row: Sequence) -> list:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    return [
        [value is None for value in row],
        non_floats,
        [v for v in row if isinstance(v, float)],
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[Sequence] | DataFrame) -> None:
    """Assert that a DataFrame has exactly the expected rows, in any order."""
    expected_rows = expected.collect() if isinstance(expected, DataFrame) else expected
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(map(tuple, expected_rows), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that a DataFrame matches the schema and rows of a DuckDB query."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows(df, expected.fetchall())


def assert_queued_as_requested(appended: DataFrame, folder: str) -> None:
    """Assert that the appended rows match the requests that were not already queued.

    New batches may have any unused IDs, as long as they map one-to-one to campaigns.
    """
    sql = """
        SELECT DISTINCT b.batch_id, if(whole, r.event_name, NULL), if(whole, r.concept_name, NULL),
               if(whole, r.event_date, NULL), kind, value
        FROM (SELECT *, event_name || concept_name || event_date IS NOT NULL AS whole,
                     trim(attr_type, ' ') AS kind, trim(attr_value, ' ') AS value
              FROM campaign_requests) r
        LEFT JOIN campaign_batches b USING (event_name, concept_name, event_date)
        WHERE (whole AND b.batch_id IS NULL) OR NOT EXISTS (
          SELECT 1 FROM work_queue q
          WHERE (q.batch_id, q.attr_type, q.attr_value)
                IS NOT DISTINCT FROM (b.batch_id, kind, value))"""
    with connect_duckdb(folder) as connection:
        ids_sql = "SELECT batch_id FROM campaign_batches UNION SELECT batch_id FROM work_queue"
        existing_ids = [
            batch_id
            for (batch_id,) in connection.sql(ids_sql).fetchall()
            if batch_id is not None
        ]
        expected = connection.sql(sql).fetchall()
    campaign_keys = ["event_name", "concept_name", "event_date"]
    is_existing = appended.batch_id.isin(existing_ids)
    existing_id = when(is_existing, appended.batch_id)
    assert_rows(
        appended.select(existing_id, *campaign_keys, "attr_type", "attr_value"),
        expected,
    )
    new_batches = set(
        collect_sorted_rows(
            appended.where(~is_existing).select("batch_id", *campaign_keys)
        )
    )
    assert (
        len(new_batches)
        == len({row[0] for row in new_batches})
        == len({row[1:] for row in new_batches})
        > 0
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def scan_statements(script: str) -> list[str]:
    """Split a script into statements character by character, as a reference implementation."""
    statements, start, position, has_code = [], 0, 0, False
    while position <= len(script):
        opener = next(
            (o for o in _CLOSING_DELIMITERS if script.startswith(o, position)), None
        )
        if position == len(script) or script[position] == ";":
            if has_code:
                statements.append(script[start:position].strip(" \t\n"))
            start = position = position + 1
            has_code = False
        elif opener:
            end = script.find(_CLOSING_DELIMITERS[opener], position + len(opener))
            position = (
                len(script) if end < 0 else end + len(_CLOSING_DELIMITERS[opener])
            )
            has_code |= opener in "'\""
        else:
            has_code |= script[position] not in " \t\n"
            position += 1
    return statements
