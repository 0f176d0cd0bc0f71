"""Incrementally match streaming purchases to the browses that preceded them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, expr, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from stencilmart.audience.settings import Settings
from stencilmart.functions.dates import days_before
from stencilmart.operators.joins import fits_broadcast
from stencilmart.operators.relational import union_all
from stencilmart.sources.tables import Table
from stencilmart.streaming.journal import Journal
from stencilmart.streaming.runner import MicroBatch, StreamConfig

_PAIR_KEYS = ["user_id", "category_id"]
_DAYS_SCHEMA = "user_id bigint, category_id bigint, day date, is_purchase boolean"
_MATCH_SCHEMA = "user_id bigint, category_id bigint, purchase_date date, browse_days int, last_browse date"
_MERGED_MATCHES = """SELECT user_id, category_id, purchase_date,
    max(browse_days) AS browse_days, max(last_browse) AS last_browse
    FROM {rows} GROUP BY user_id, category_id, purchase_date"""


def find_changed_matches(active_days: DataFrame, lookback: int) -> DataFrame:
    """Return purchase days where the user browsed that category 1 to ``lookback`` days earlier.

    A match is returned only if ``is_new`` is set on the purchase or a row in its lookback window.
    A sliding window over the distinct days per user and category avoids a range join's fan-out.
    """
    days = active_days.groupBy(*_PAIR_KEYS, "day", "is_purchase").agg(
        expr("bool_or(is_new) is_new")
    )
    window = (
        Window.partitionBy(*_PAIR_KEYS)
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback, -1)
    )
    browse_date = expr("if(is_purchase, null, day)")
    timeline = days.withColumns(
        {
            "browse_days": count(browse_date).over(window).cast("int"),
            "last_browse": F.max(browse_date).over(window),
            "changed": col("is_new") | bool_or("is_new").over(window),
        }
    )
    matches = timeline.where("is_purchase AND changed AND browse_days > 0")
    return matches.selectExpr(
        *_PAIR_KEYS, "day AS purchase_date", "browse_days", "last_browse"
    )


def match_conversions(
    browses: DataFrame,
    purchases: DataFrame,
    settings: Settings,
    active_days: Table,
    matches: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Maintain the purchases preceded by browsing in ``matches``, regardless of arrival order.

    A stream-stream join without a watermark would keep both logs in state indefinitely. Instead,
    each micro-batch appends its distinct active days to ``active_days``, reads and rematches only
    the surrounding dates, and writes only the changed matches. A match can only gain browses, so
    ``matches`` is a view of the maximum ``browse_days`` and ``last_browse`` for each match.
    """
    day_journal = Journal(active_days, _DAYS_SCHEMA, "day")
    match_journal = Journal(
        matches.companion("journal"), _MATCH_SCHEMA, "purchase_date", _MERGED_MATCHES
    )
    matches.define_as(match_journal.merged_sql())
    lookback = settings.browse_days
    events = union_all(
        df.where(settings.on_site()).selectExpr(
            *_PAIR_KEYS, f"{date_col} AS day", f"{is_purchase} AS is_purchase"
        )
        for df, date_col, is_purchase in [
            (browses, "browse_date", False),
            (purchases, "purchase_date", True),
        ]
    )

    def process_batch(batch: MicroBatch) -> None:
        new_days = day_journal.record(batch.number, batch.rows.distinct())
        min_day, max_day = new_days.agg(F.min("day"), F.max("day")).first()
        if min_day is None:
            return
        candidates = day_journal.before(batch.number).where(
            f"day BETWEEN {days_before(min_day, lookback)} AND {days_before(max_day, -lookback)}"
        )
        if fits_broadcast(new_days):
            candidates = candidates.join(broadcast(new_days), _PAIR_KEYS, "left_semi")
        candidates = candidates.withColumn("is_new", lit(False))
        candidates = candidates.unionByName(new_days.withColumn("is_new", lit(True)))
        with_purchase = candidates.join(
            candidates.where("is_purchase"), _PAIR_KEYS, "left_semi"
        )
        match_journal.record(
            batch.number, find_changed_matches(with_purchase, lookback)
        )

    return config.start(
        events.dropna(), process_batch, [active_days, match_journal.table]
    )
