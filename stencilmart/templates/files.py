"""Read and write parameter sets and repeat tables as TSV files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    posexplode_outer,
    raise_error,
    regexp_extract,
    when,
)

from stencilmart.sources.tsv import publish_tsv, read_tables_with_headers, read_tsv

_ENTRY_SCHEMA = "entry_no int, variable string, value string"


@dataclass(frozen=True)
class BindingFiles:
    """TSV reader and writer for a table with an array column of ``(variable, value)`` entries.

    Each entry is one record. A null or empty array becomes one record with a null ``entry_no``.
    """

    owner_schema: str
    list_column: str

    @property
    def _owner(self) -> list[str]:
        return [column.split()[0] for column in self.owner_schema.split(",")]

    def write(self, df: DataFrame, folder: str) -> None:
        """Publish the table to ``folder``, replacing any previous output."""
        entries = df.select(*self._owner, posexplode_outer(self.list_column))
        publish_tsv(
            entries.selectExpr(*self._owner, "pos + 1 AS entry_no", "col.*"), folder
        )

    def read_records(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the flat records as stored in the files."""
        return read_tsv(spark, folder, f"{self.owner_schema}, {_ENTRY_SCHEMA}")

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table, rebuilding each array in ``entry_no`` order."""
        entry = "if(entry_no IS NULL, null, struct(entry_no, struct(variable, value) AS entry))"
        entries = expr(f"sort_array(collect_list({entry})).entry AS {self.list_column}")
        return self.read_records(spark, folder).groupBy(*self._owner).agg(entries)


PARAMETER_FILES = BindingFiles("set_id bigint, template_id bigint", "params")
REPEAT_FILES = BindingFiles("template_id bigint, spec_no int, row_no int", "cells")
NAMED_PARAMETER_FILES = BindingFiles("set_id bigint, template_name string", "params")

_REPEAT_FILE_PATTERN = r"(?s)\A(.+)\.([0-9]{1,9})\.\w+\z"


def read_named_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(template_name, spec_no, row_no, cells)`` from files such as ``report.sql.1.tsv``.

    That file is repeat table 1 of the template ``report.sql``. Its header lists the placeholders,
    and each record is one row. A file name that does not match this pattern fails the query.
    """
    file_name = col("name")
    error = raise_error(concat(file_name, lit(" is not named <template>.<number>.tsv")))
    valid_name = when(file_name.rlike(_REPEAT_FILE_PATTERN), file_name).otherwise(error)
    return read_tables_with_headers(spark, folder).select(
        regexp_extract(valid_name, _REPEAT_FILE_PATTERN, 1).alias("template_name"),
        regexp_extract(valid_name, _REPEAT_FILE_PATTERN, 2)
        .cast("int")
        .alias("spec_no"),
        "row_no",
        "cells",
    )
