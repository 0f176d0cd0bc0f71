"""Read and write tab-separated files with a header.

Fields are double-quoted when necessary, and embedded quotes are escaped by doubling. Null is an
empty field and the empty string is ``""``. Nothing else is special: ``NA``, single quotes,
backslashes and leading or trailing spaces are all literal data.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from stencilmart.sources.dataset import create_local_df
from stencilmart.sources.folders import (
    latest_version_path,
    publish_version,
    read_text,
    write_text,
)
from stencilmart.sources.text_files import read_whole_files

_DIALECT_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^\t\r\n]*+)'
_RECORD_PATTERN = rf"(?s)(?=.)({_FIELD_PATTERN}(?:\t{_FIELD_PATTERN})*+[^\r\n]*+)\r?\n?"


def read_options(multiline: bool) -> dict[str, str]:
    """Return Spark CSV reader options that validate each file's header against the schema."""
    # Spark reads any field equal to nullValue as null, including a quoted empty string. With a
    # sentinel that never occurs in the data, only unquoted empty fields are null.
    null_sentinel = uuid.uuid4().hex
    return {
        **_DIALECT_OPTIONS,
        "enforceSchema": "false",
        "nullValue": null_sentinel,
        "multiLine": str(multiline),
    }


def write_tsv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder, one file per task."""
    df.write.options(**_DIALECT_OPTIONS, **_WRITE_OPTIONS).csv(folder)


def publish_tsv(df: DataFrame, folder: str) -> None:
    """Publish ``df`` as a new version of ``folder``, replacing previous output."""
    with publish_version(df.sparkSession, folder) as version_path:
        write_tsv(df, version_path)


def read_tsv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a file or folder, failing if a header or row does not match the schema.

    Without a schema, types are inferred at the cost of an extra pass. Large files are split across
    tasks unless a line has unbalanced quotes, which indicates a multiline value.
    """
    path = latest_version_path(spark, path)
    line = col("value")
    has_unbalanced_quotes = line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)
    multiline = not spark.read.text(path).where(has_unbalanced_quotes).isEmpty()
    reader = spark.read.options(**read_options(multiline), mode="FAILFAST")
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def _parse_fields(record: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        inner = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(r'(?s)\A".*"\z'), inner).when(field != "", field)

    terminated = concat(record, lit("\t"))
    return transform(
        regexp_extract_all(terminated, lit(rf"\G({_FIELD_PATTERN})\t"), 1),
        unquote_field,
    )


def read_tables_with_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of small files, each with its own header, as ``(name, row_no, cells)``.

    ``cells`` pairs each header ``variable`` with the record's ``value``. Empty lines are records
    only in single-column files. The query fails if a record's field count differs from the header.
    """
    text = regexp_replace(col("content").cast("string"), "\\A\ufeff", "")
    records = regexp_extract_all(text, lit(_RECORD_PATTERN), 1).alias("records")
    files = read_whole_files(spark, folder).select("name", records)
    with_header = files.withColumn("variable", _parse_fields(get("records", 0)))
    df = with_header.select(
        "name", "variable", posexplode("records").alias("row_no", "record")
    )
    df = df.where("row_no > 0 AND (record != '' OR size(variable) = 1)")
    size_error = (
        "raise_error(name || ': record ' || row_no || ' does not fit the header')"
    )
    cells = f"if(size(value) = size(variable), arrays_zip(variable, value), {size_error}) AS cells"
    return df.withColumn("value", _parse_fields(col("record"))).selectExpr(
        "name", "row_no", cells
    )


def read_control_table(spark: SparkSession, path: str) -> list[dict[str, str]]:
    """Read a small job configuration file, preserving row and column order."""
    buffer = io.StringIO(read_text(spark, path), newline="")
    records = [
        record for record in csv.reader(buffer, delimiter="\t", strict=True) if record
    ]
    if not records:
        raise ValueError(f"{path} has no header")
    header, *rows = records
    if len(set(header)) < len(header):
        raise ValueError(f"{path} names a column twice")
    for row_no, row in enumerate(rows, 1):
        if len(row) != len(header):
            raise ValueError(
                f"{path}: row {row_no} has {len(row)} fields, not {len(header)}"
            )
    return [dict(zip(header, row, strict=True)) for row in rows]


def read_control_frame(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Return the rows of :func:`read_control_table` as a DataFrame cast to ``schema``."""
    types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    rows = [[row[name] for name in types] for row in read_control_table(spark, path)]
    raw_df = create_local_df(
        spark, rows, ", ".join(f"`{name}` string" for name in types)
    )
    return raw_df.select(
        *(raw_df[name].cast(data_type) for name, data_type in types.items())
    )


def write_control_table(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    rows: Iterable[Sequence[object]],
) -> None:
    """Create a small configuration file readable by :func:`read_control_table`."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\t", lineterminator="\n").writerows([header, *rows])
    write_text(spark, path, buffer.getvalue())
