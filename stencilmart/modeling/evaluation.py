"""Evaluation of scores, rank limits and the suppression window against subsequent purchases.

The model produces few distinct scores, so each metric first aggregates pair counts per score.
Sorts and window functions then run on those aggregates instead of on individual pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, expr, lag

from stencilmart.audience.settings import Settings
from stencilmart.modeling.outcomes import count_conversions

_NUM_SCORE_BANDS = 10


def conversion_by_band(outcomes: DataFrame) -> DataFrame:
    """Compute pairs, conversions, mean score, ``rate`` and ``lift`` per 0.1-wide score band."""
    band_sql = " + ".join(
        f"int(prob_score >= {edge / _NUM_SCORE_BANDS}D)"
        for edge in range(1, _NUM_SCORE_BANDS)
    )
    bands = outcomes.groupBy(expr(band_sql).alias("band")).agg(
        count("*").alias("pairs"),
        count_if("converted").alias("converted"),
        avg("prob_score").alias("mean_score"),
    )
    summary = bands.selectExpr(
        "sum(converted) / sum(pairs) AS overall",
        "collect_list(struct(*, converted / pairs AS rate)) AS bands",
    )
    rates = summary.selectExpr("overall", "inline(bands)")
    return rates.selectExpr("*", "try_divide(rate, overall) AS lift").drop("overall")


def auc_by(outcomes: DataFrame, key: str) -> DataFrame:
    """Compute ROC AUC per key, with converted pairs as positives. Ties count as half."""
    score_counts = count_conversions(outcomes, key, "prob_score").withColumn(
        "others", expr("pairs - converted")
    )
    cumulative_negatives = F.sum("others").over(
        Window.partitionBy(key).orderBy("prob_score")
    )
    win_counts = score_counts.withColumn(
        "wins", col("converted") * (cumulative_negatives - col("others") / 2)
    )
    return win_counts.groupBy(key).agg(
        F.sum("pairs").alias("pairs"),
        F.sum("converted").alias("converted"),
        expr("try_divide(sum(wins), double(sum(converted)) * sum(others)) AS auc"),
    )


def conversion_by_rank(outcomes: DataFrame) -> DataFrame:
    """Compute active pair counts and conversion rates per signal and rank from ranked activity."""
    active_pairs = outcomes.select(
        "signal", "rank_no", "user_id", "target_id", "converted"
    ).distinct()
    return count_conversions(active_pairs, "signal", "rank_no").selectExpr(
        "*", "converted / pairs AS rate"
    )


def purchase_gaps(purchases: DataFrame, settings: Settings) -> DataFrame:
    """Summarize the buyer count and the days between repeat purchases for each category.

    The exact lower median is computed from a histogram of gaps to avoid sorting a whole category.
    """
    purchase_dates = purchases.where(settings.on_site()).select(
        "category_id", "user_id", "purchase_date"
    )
    buyer_window = Window.partitionBy("category_id", "user_id").orderBy("purchase_date")
    gap = datediff("purchase_date", lag("purchase_date").over(buyer_window))
    histogram = (
        purchase_dates.dropna()
        .distinct()
        .withColumn("gap", gap)
        .groupBy("category_id", "gap")
    )
    histogram = histogram.agg(
        expr("count_if(gap IS NULL) AS firsts"), expr("count(gap) AS n")
    )
    category_window = Window.partitionBy("category_id")
    reached_median = 2 * F.sum("n").over(category_window.orderBy("gap")) >= F.sum(
        "n"
    ).over(category_window)
    return (
        histogram.withColumn("past_middle", reached_median)
        .groupBy("category_id")
        .agg(
            expr("sum(firsts) AS buyers"),
            expr("sum(n) AS gaps"),
            expr("sum(if(gap <= 14, n, 0)) AS within_14"),
            expr("sum(if(gap <= 28, n, 0)) AS within_28"),
            expr("min(if(past_middle, gap, null)) AS median_gap"),
        )
    )
