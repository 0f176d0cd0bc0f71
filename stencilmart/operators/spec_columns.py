"""Generate columns from the rows of spec tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row

MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class ColumnSpec:
    """A small table with one row per output column, and a function that builds each expression."""

    table: DataFrame
    make: Callable[[Row], Column]
    name_column: str = "name"
    order_column: str = "row_no"

    def columns(self) -> dict[str, Column]:
        """Return the column expressions keyed by name, sorted by ``order_column``."""
        rows = self.table.take(MAX_COLUMNS + 1)
        if len(rows) > MAX_COLUMNS:
            raise ValueError(f"a spec table may define at most {MAX_COLUMNS} columns")
        rows.sort(key=lambda row: row[self.order_column])
        columns = {row[self.name_column]: self.make(row) for row in rows}
        if len(columns) < len(rows):
            raise ValueError("a spec table names the same column twice")
        return columns


def columns_from_specs(
    df: DataFrame, specs: Sequence[ColumnSpec], keys: Sequence[str] | None = None
) -> DataFrame:
    """Compute one column per spec row in a single pass over ``df``.

    If ``keys`` is given, the columns are aggregates grouped by those keys. Otherwise they are
    appended to every row.
    """
    columns = [
        column.alias(name) for spec in specs for name, column in spec.columns().items()
    ]
    if keys is None:
        return df.select("*", *columns)
    return df.groupBy(*keys).agg(*columns) if columns else df.select(*keys).distinct()
