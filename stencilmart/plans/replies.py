"""Store query results as Parquet, preserving row order, column names and types."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    to_json,
)
from pyspark.sql.types import StructField, StructType

from stencilmart.sources.folders import latest_version_path, read_text, write_text

_POSITION_COLUMN = "_position"
_SCHEMA_FILE = "_schema.json"

# monotonically_increasing_id() puts the row index in this many low bits and the partition ID above.
_ROW_BITS = 33

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _needs_json(field: StructField) -> bool:
    """Return whether a field is or contains an interval or void type, unsupported in Parquet."""
    type_json = field.dataType.json()
    return '"interval"' in type_json or '"void"' in type_json


def _storage_column_names(schema: StructType) -> list[str]:
    """Return column names, suffixed by index if any collide, since Parquet forbids duplicates."""
    if len({_POSITION_COLUMN, *map(str.lower, schema.names)}) > len(schema):
        return schema.names
    return [f"{name}_{index}" for index, name in enumerate(schema.names)]


def write_result(df: DataFrame, path: str) -> None:
    """Write a query result to a new folder, adding a column that records the row order."""
    renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    columns = (
        (
            to_json(struct(field.name), _LOSSLESS_JSON_OPTIONS)
            if _needs_json(field)
            else field.name
        )
        for field in renamed_df.schema
    )
    indexed_df = renamed_df.select(*columns, monotonically_increasing_id())
    indexed_df.toDF(*_storage_column_names(df.schema), _POSITION_COLUMN).write.parquet(
        path
    )
    write_text(df.sparkSession, f"{path}/{_SCHEMA_FILE}", df.schema.json())


class StoredResult:
    """A reader for the output of :func:`write_result` in a folder or its latest version."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = latest_version_path(spark, folder)
        schema = StructType.fromJson(
            json.loads(read_text(spark, f"{path}/{_SCHEMA_FILE}"))
        )
        storage_schema = StructType()
        for name, field in zip(_storage_column_names(schema), schema):
            storage_schema.add(name, "string" if _needs_json(field) else field.dataType)
        fields = [
            StructField(f"c{index}", field.dataType)
            for index, field in enumerate(schema)
        ]
        df = spark.read.schema(storage_schema.add(_POSITION_COLUMN, "long")).parquet(
            path
        )
        self._rows = df.toDF(*(field.name for field in fields), _POSITION_COLUMN)
        self._values = list(map(_restore_column, fields))
        self._names = schema.names

    def count(self) -> int:
        """Return the number of rows."""
        return self._rows.count()

    def read(self) -> DataFrame:
        """Return the result with its original column names, types and row order."""
        return (
            self._rows.orderBy(_POSITION_COLUMN)
            .select(*self._values)
            .toDF(*self._names)
        )

    def lines(self) -> DataFrame:
        """Return ``(row_no, reply)``: 1-based row numbers and tab-separated values, nulls as NA."""
        line = concat_ws(
            "\t", *(coalesce(c.cast("string"), lit("NA")) for c in self._values)
        )
        df = self._rows.withColumn("task", shiftright(_POSITION_COLUMN, _ROW_BITS))
        # The unpartitioned window only processes one row per write task.
        offset = F.sum("count").over(Window.orderBy("task")) - col("count")
        offsets_df = df.groupBy("task").count().select("task", offset.alias("before"))
        row_no = expr(f"before + {_POSITION_COLUMN} % {1 << _ROW_BITS} + 1 AS row_no")
        return df.join(broadcast(offsets_df), "task").select(
            row_no, line.alias("reply")
        )


def _restore_column(field: StructField) -> Column:
    if _needs_json(field):
        return from_json(field.name, StructType([field]), _LOSSLESS_JSON_OPTIONS)[
            field.name
        ]
    return col(field.name)
