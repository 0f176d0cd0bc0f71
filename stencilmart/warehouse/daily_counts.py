"""Daily browse counts, updated incrementally to avoid rescanning the raw log on each run."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stencilmart.functions.dates import loaded_between
from stencilmart.operators.mutations import LAST_INCREMENT, accumulate
from stencilmart.sources.folders import ScratchFolder
from stencilmart.sources.tables import Table

_REQUIRED_COLUMNS = ["user_id", "category_id", "browse_date"]
_KEY_COLUMNS = [*_REQUIRED_COLUMNS, "site"]
_SCHEMA = (
    "user_id bigint, category_id bigint, browse_date date, site int, n bigint, "
    f"last_loaded timestamp_ntz, {LAST_INCREMENT} bigint"
)
_LEDGER_PREFIX = "increment."


class IncrementError(ValueError):
    """Raised when applying an increment would double-count rows."""


@dataclass(frozen=True)
class Increment:
    """The log rows loaded in the half-open interval ``[since, until)``."""

    since: datetime = datetime.min
    until: datetime = datetime.max

    def overlaps(self, other: Increment) -> bool:
        """Return whether the two time intervals overlap."""
        return self.since < other.until and other.since < self.until


class DailyCounts:
    """Browse counts per user, category, day and site (including null), with an increment ledger."""

    def __init__(self, table: Table) -> None:
        self.table = table.ensure(_SCHEMA, ["browse_date"])

    def read(self) -> DataFrame:
        """Return the counts as ``(user_id, category_id, browse_date, site, n, last_loaded)``."""
        return self.table.read().select(*_KEY_COLUMNS, "n", "last_loaded")

    def ledger(self) -> dict[Increment, bool]:
        """Map each increment to whether it finished, in the order the increments were started."""
        properties = sorted(self.table.properties().items())
        entries = (
            json.loads(value)
            for key, value in properties
            if key.startswith(_LEDGER_PREFIX)
        )
        return {
            Increment(
                datetime.fromisoformat(since), datetime.fromisoformat(until)
            ): finished
            for since, until, finished in entries
        }

    def apply(self, browses: DataFrame, increment: Increment) -> None:
        """Add an increment's browses to the counts, rewriting only the affected date partitions.

        A finished increment is skipped and an interrupted one is resumed. Raises
        :class:`IncrementError` if another increment overlaps this one or is still unfinished.
        """
        ledger = self.ledger()
        if ledger.setdefault(increment, False):
            return
        for other, finished in ledger.items():
            if other != increment and (other.overlaps(increment) or not finished):
                state = "applied" if finished else "unfinished"
                raise IncrementError(f"{increment} clashes with the {state} {other}")
        number = list(ledger).index(increment)
        new_browses = browses.where(loaded_between(increment.since, increment.until))
        counts = new_browses.dropna(subset=_REQUIRED_COLUMNS).groupBy(*_KEY_COLUMNS)
        counts = counts.agg(
            count("*").alias("n"), F.max("loaded_at").alias("last_loaded")
        )
        with ScratchFolder(self.table.spark, "increment") as scratch:
            counts = scratch.store(counts)
            self._note(number, increment, finished=False)
            accumulate(self.table, counts, number, sums=["n"], maxima=["last_loaded"])
        self._note(number, increment, finished=True)

    def _note(self, number: int, increment: Increment, finished: bool) -> None:
        entry = [increment.since.isoformat(), increment.until.isoformat(), finished]
        self.table.set_property(f"{_LEDGER_PREFIX}{number:08d}", json.dumps(entry))
