"""Append-only tables whose write cost scales with the micro-batch size, not the history size.

Each micro-batch is written as one sorted *segment*, and segments are merged on read. Tiered
compaction merges every few segments of a tier into one segment of the next, so a row is rewritten
once per tier and the number of tiers grows logarithmically.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from stencilmart.operators.joins import broadcast_if_few_rows
from stencilmart.sources.tables import Table

SEGMENTS_PER_TIER = 8

_LISTED_KEYS = 1_000


class Journal:
    """A table of segments, each sorted by ``key`` to enable data skipping on key filters.

    ``merge_query`` is a query over ``{rows}`` that merges the rows and preserves their columns.
    It must tolerate duplicates, since an interrupted compaction leaves both its input and output.
    """

    def __init__(
        self,
        table: Table,
        schema: str,
        key: str,
        merge_query: str = "SELECT DISTINCT * FROM {rows}",
    ) -> None:
        self.table = table.ensure(
            f"{schema}, tier int, delivery bigint", ["tier", "delivery"]
        )
        self._key, self._merged = key, merge_query

    def merged_sql(self, predicate: str = "true") -> str:
        """Return the SQL that merges the segments matching ``predicate`` (all by default)."""
        rows = f"(SELECT * EXCEPT (tier, delivery) FROM {self.table.sql_name} WHERE {predicate})"
        return self._merged.format(rows=rows)

    def before(self, number: int) -> DataFrame:
        """Return the unmerged rows of all micro-batches before batch ``number``."""
        return self.table.read().where(f"delivery < {number}").drop("tier", "delivery")

    def history_of(self, lookup_df: DataFrame, number: int) -> DataFrame:
        """Return the rows of :meth:`before` whose integer key appears in ``lookup_df``.

        Small key sets are pushed down to the scan, so it reads only pages that may contain them.
        """
        keys = lookup_df.select(self._key).distinct()
        literals = [str(key) for (key,) in keys.take(_LISTED_KEYS + 1)]
        if len(literals) > _LISTED_KEYS:
            return self.before(number).join(
                broadcast_if_few_rows(keys), self._key, "left_semi"
            )
        return self.before(number).where(
            f"{self._key} IN ({', '.join(literals) or 'null'})"
        )

    def record(self, number: int, rows: DataFrame) -> DataFrame:
        """Write a micro-batch, overwriting any previous attempt, and return the stored rows."""
        self._compact(number)
        segment = rows.hint("rebalance").sortWithinPartitions(self._key)
        self.table.replace_partition((0, number), segment)
        return self.table.read_partitions([(0, number)]).drop("tier", "delivery")

    def _compact(self, number: int) -> None:
        """Compact full tiers, using only batches before ``number`` as those cannot be replayed."""
        for tier in count():
            segments = [
                (int(level), int(batch)) for level, batch in self.table.partitions()
            ]
            if all(level < tier for level, _ in segments):
                return
            eligible = [
                (level, batch)
                for level, batch in segments
                if level == tier and batch < number
            ]
            if len(eligible) >= SEGMENTS_PER_TIER:
                merged = self.table.spark.sql(
                    self.merged_sql(self.table.in_partitions(eligible))
                )
                self.table.replace_partition(
                    (tier + 1, max(eligible)[1]), merged.orderBy(self._key)
                )
                self.table.drop_partitions(
                    {(str(level), str(batch)) for level, batch in eligible}
                )
