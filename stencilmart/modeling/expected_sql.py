"""Reference DuckDB queries that produce the expected results for the model evaluation tests."""

from __future__ import annotations

from stencilmart.audience.expected_sql import SCORING_CTES

_LATER_PURCHASES = """(
  SELECT DISTINCT user_id, category_id AS target_id, true AS bought FROM purchases
  WHERE site IN (0, 100) AND purchase_date BETWEEN '2025-05-01' AND '2025-05-07'
    AND category_id IS NOT NULL)"""

OUTCOMES = f"""{SCORING_CTES}
SELECT s.*, bought IS NOT NULL AS converts
FROM scores s LEFT JOIN {_LATER_PURCHASES} USING (user_id, target_id)"""

CONVERSION_BY_BAND = f"""
WITH outcomes AS ({OUTCOMES})
SELECT least(floor(prob_score::DECIMAL(7, 6) * 10), 9)::INT AS band, count(*) AS pairs,
       count(*) FILTER (converts) AS converted, avg(prob_score) AS mean_score,
       converted / pairs AS rate,
       rate / (SELECT nullif(avg(converts::INT), 0) FROM outcomes) AS lift
FROM outcomes GROUP BY 1"""

AUC_BY_TARGET = f"""
SELECT target_id, count(*) AS pairs, count(*) FILTER (converts) AS converted,
       (sum(mid_rank) FILTER (converts) - converted * (converted + 1) / 2)
         / nullif(converted * (pairs - converted), 0) AS auc
FROM (
  SELECT *, rank() OVER (PARTITION BY target_id ORDER BY prob_score)
            + (count(*) OVER (PARTITION BY target_id, prob_score) - 1) / 2 AS mid_rank
  FROM ({OUTCOMES}))
GROUP BY 1"""

CONVERSION_BY_RANK = f"""{SCORING_CTES}
SELECT signal, rank_no, count(*) AS pairs, count(bought) AS converted, converted / pairs AS rate
FROM (SELECT DISTINCT signal, rank_no, user_id, target_id FROM signals WHERE signal != 'buy')
LEFT JOIN {_LATER_PURCHASES} USING (user_id, target_id)
GROUP BY 1, 2"""

PURCHASE_GAPS = """
SELECT category_id, count(DISTINCT user_id) AS buyers, count(gap) AS gaps,
       count(*) FILTER (gap <= 14) AS within_14, count(*) FILTER (gap <= 28) AS within_28,
       (list(gap ORDER BY gap) FILTER (gap IS NOT NULL))[(count(gap) + 1) // 2]::INT AS median_gap
FROM (
  SELECT *, purchase_date - lag(purchase_date)
            OVER (PARTITION BY user_id, category_id ORDER BY purchase_date) AS gap
  FROM (SELECT DISTINCT user_id, category_id, purchase_date FROM purchases WHERE site IN (0, 100))
  WHERE user_id IS NOT NULL AND category_id IS NOT NULL AND purchase_date IS NOT NULL)
GROUP BY 1"""

LEARNED_RELATED_LISTS = f"""
WITH browsed AS (
  SELECT *, count(*) OVER (PARTITION BY category_id) AS browsers
  FROM (SELECT DISTINCT user_id, category_id FROM browses
        WHERE site IN (0, 100) AND browse_date BETWEEN '2025-04-21' AND '2025-04-30')
  WHERE user_id IS NOT NULL AND category_id IS NOT NULL
), supported AS (
  SELECT target_id, category_id, browsers, count(*) AS support
  FROM browsed JOIN {_LATER_PURCHASES} USING (user_id) GROUP BY ALL HAVING support >= 2
)
SELECT target_id,
       row_number() OVER (PARTITION BY target_id
                          ORDER BY support / browsers DESC, support DESC, category_id
                         )::INT AS rank_no,
       category_id AS browse_category, support, browsers, support / browsers AS probability
FROM supported QUALIFY rank_no <= 20"""
