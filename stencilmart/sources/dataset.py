"""Input table schemas, and loaders that read the tables from a folder or a database."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stencilmart.sources.tables import Table

BINDINGS_TYPE = "array<struct<variable: string, value: string>>"

SCHEMAS = {
    "campaign_requests": (
        "event_name string, concept_name string, event_date date, "
        "attr_type string, attr_value string"
    ),
    "campaign_batches": (
        "batch_id bigint, event_name string, concept_name string, insert_date date, event_date date"
    ),
    "work_queue": (
        "batch_id bigint, attr_type string, attr_value string, "
        "nature string, model_version string, status int"
    ),
    "related_categories": (
        "target_id bigint, rank_no int, browse_category bigint, bid_category bigint, "
        "buy_category bigint, watch_category bigint"
    ),
    "cohort_users": "user_id bigint",
    "listings": "item_id bigint, category_id bigint, site int, end_date date",
    "browses": (
        "user_id bigint, item_id bigint, category_id bigint, browse_date date, site int, "
        "loaded_at timestamp_ntz"
    ),
    "bids": (
        "user_id bigint, item_id bigint, bid_date date, site int, end_date date, "
        "loaded_at timestamp_ntz"
    ),
    "purchases": (
        "user_id bigint, category_id bigint, purchase_date date, site int, loaded_at timestamp_ntz"
    ),
    "template_lines": "template_id bigint, line_no int, line_text string",
    "param_sets": f"set_id bigint, template_id bigint, params {BINDINGS_TYPE}",
    "repeat_rows": f"template_id bigint, spec_no int, row_no int, cells {BINDINGS_TYPE}",
}

Tables = Mapping[str, DataFrame]
"""Input tables keyed by name. Jobs accept any such mapping, including a plain ``dict``."""


class SchemaError(ValueError):
    """A declared column is missing from a table or has the wrong type."""


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Validate an input table and select its declared columns, or raise :class:`SchemaError`."""
    actual_types = dict(df.dtypes)
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")
    return df.select(*expected_types)


class _LazyTables(Mapping[str, DataFrame]):
    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def load_folder_tables(spark: SparkSession, folder: str) -> Tables:
    """Return the tables stored as ``<folder>/<name>.parquet``, each loaded on first access."""
    return _LazyTables(
        lambda name: spark.read.schema(SCHEMAS[name]).parquet(
            f"{folder}/{name}.parquet"
        )
    )


def load_database_tables(spark: SparkSession, database: str) -> Tables:
    """Return the tables of a catalog database, each loaded and validated on first access."""
    return _LazyTables(
        lambda name: check_schema(name, Table(spark, database, name).read())
    )


def with_tables(tables: Tables, **overrides: DataFrame) -> Tables:
    """Return a view of ``tables`` with the given entries overridden."""
    return ChainMap(overrides, tables)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows as a local relation, which needs no Spark tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
