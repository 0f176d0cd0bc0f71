"""Reference DuckDB SQL that defines the expected results of the audience queries for tests."""

from __future__ import annotations

_IS_LEAF = "trim(attr_type, ' ') = 'leaf'"
_IS_ID = "regexp_full_match(trim(attr_value, ' '), '[0-9]{1,18}')"
_TARGET = "try_cast(trim(attr_value, ' ') AS BIGINT)"


def build_scoring_ctes(
    run_date: str = "2025-05-01",
    sites: str = "0, 100",
    max_rank: int = 20,
    statuses: str = "0",
) -> str:
    """Build a ``WITH`` clause with the CTEs of one scoring run, from ``claim`` to ``audience``."""
    day = f"DATE '{run_date}'"
    feature_exprs = ",\n".join(
        f"""count(DISTINCT rank_no) FILTER (signal = '{signal}' AND scored)::INT AS {signal}_ranks,
            bool_or(signal = '{signal}' AND scored AND rank_no <= 5)::INT AS {signal}_top5"""
        for signal in ("browse", "bid", "buy")
    )
    return f"""
WITH RECURSIVE claim AS (
  SELECT DISTINCT batch_id, {_TARGET} AS target_id FROM work_queue
  WHERE status IN ({statuses}) AND {_IS_LEAF} AND {_IS_ID}
), lists AS (
  SELECT DISTINCT * FROM related_categories WHERE target_id IN (SELECT target_id FROM claim)
), links AS (
  SELECT 'browse' AS signal, target_id, rank_no, browse_category AS category_id FROM lists
  UNION SELECT 'bid', target_id, rank_no, bid_category FROM lists
  UNION SELECT 'buy', target_id, rank_no, buy_category FROM lists
), counted AS (
  SELECT * FROM (
    SELECT 'browse' AS signal, user_id, category_id FROM browses
    WHERE site IN ({sites}) AND browse_date BETWEEN {day} - 10 AND {day} - 1
    UNION ALL
    SELECT 'bid', user_id, category_id
    FROM bids b JOIN (SELECT DISTINCT * FROM listings) l USING (item_id)
    WHERE b.site IN ({sites}) AND l.site IN ({sites}) AND b.end_date >= {day} - 91
      AND l.end_date >= {day} - 91 AND bid_date BETWEEN {day} - 90 AND {day} - 1
    UNION ALL
    SELECT 'buy', user_id, category_id FROM purchases
    WHERE site IN ({sites}) AND purchase_date BETWEEN {day} - 28 AND {day} - 1
  ) WHERE user_id IN (SELECT user_id FROM cohort_users)
), signals AS (
  SELECT signal, user_id, target_id, rank_no, category_id, count(*) AS n
  FROM counted JOIN links USING (signal, category_id) GROUP BY ALL
), features AS (
  SELECT user_id, target_id, bool_or(signal != 'buy') AS candidate, {feature_exprs}
  FROM (SELECT *, rank_no BETWEEN 1 AND {max_rank} AS scored FROM signals) GROUP BY ALL
), linear AS (
  SELECT user_id, target_id, browse_ranks, bid_ranks, browse_top5, bid_top5,
         round(-4.672413907 + 5.272812141 * browse_ranks - 1.578197335 * bid_ranks
               + 4.756467787 * browse_top5 + 5.007209337 * bid_top5, 5)::DECIMAL(18, 5) AS z
  FROM features WHERE candidate
), scores AS (
  SELECT *, round(1 / round(1 + exp(-z::DOUBLE), 5), 6) AS prob_score FROM linear
), kept AS (
  SELECT user_id, target_id, prob_score FROM scores s
  WHERE NOT EXISTS (
    SELECT 1 FROM counted p
    WHERE signal = 'buy' AND p.user_id = s.user_id AND category_id = s.target_id
      AND category_id IN (SELECT {_TARGET} FROM campaign_requests WHERE {_IS_LEAF} AND {_IS_ID}))
), audience AS (
  SELECT batch_id, user_id, max(prob_score) AS prob_score
  FROM kept JOIN claim USING (target_id) GROUP BY ALL
)"""


SCORING_CTES = build_scoring_ctes()

PENDING_CLAIM = f"{SCORING_CTES} SELECT * FROM claim"
RELATED_OF_PENDING = f"{SCORING_CTES} SELECT * FROM lists"
BROWSE_SIGNALS = (
    f"{SCORING_CTES} SELECT * EXCLUDE (signal) FROM signals WHERE signal = 'browse'"
)
BID_SIGNALS = (
    f"{SCORING_CTES} SELECT * EXCLUDE (signal) FROM signals WHERE signal = 'bid'"
)
CANDIDATE_PAIRS = f"{SCORING_CTES} SELECT DISTINCT user_id, target_id FROM signals WHERE signal != 'buy'"
PROPENSITY_SCORES = f"{SCORING_CTES} SELECT * FROM scores"
SCORES_WITHOUT_BUYERS = f"{SCORING_CTES} SELECT * FROM kept"
BATCH_AUDIENCE = f"{SCORING_CTES} SELECT * FROM audience"
TEN_RANK_SCORES = f"{build_scoring_ctes(max_rank=10)} SELECT * FROM scores"
TEN_RANK_AUDIENCE = (
    f"{build_scoring_ctes('2025-04-28', max_rank=10)} SELECT * FROM audience"
)

_COUNT_COLUMNS = ", ".join(
    f"coalesce(max(n) FILTER (signal = '{signal}' AND rank_no = {rank}), 0) AS {signal}_{rank:02d}"
    for signal in ("browse", "bid")
    for rank in range(1, 21)
)
SIGNAL_MATRIX = f"""{SCORING_CTES}
SELECT user_id, target_id, {_COUNT_COLUMNS} FROM signals WHERE signal != 'buy' GROUP BY ALL"""

THREE_SIGNAL_FEATURES = f"""{SCORING_CTES}
SELECT user_id, target_id, browse_ranks, bid_ranks, buy_ranks, browse_top5, bid_top5, buy_top5
FROM features"""

AUDIENCE_BY_MARKET = " UNION ALL ".join(
    f"({build_scoring_ctes(sites=sites)} SELECT '{market}' AS market, * FROM audience)"
    for market, sites in {"home": "0, 100", "north": "7, 21", "coast": "42, 63"}.items()
)

AUDIENCE_HISTORY = " UNION ALL ".join(
    f"({build_scoring_ctes(run_date)} SELECT DATE '{run_date}' AS run_date, * FROM audience)"
    for run_date in [*(f"2025-04-{day}" for day in range(25, 31)), "2025-05-01"]
)

AUDIENCE_CHANGES = f"""
SELECT coalesce(o.batch_id, n.batch_id) AS batch_id, coalesce(o.user_id, n.user_id) AS user_id,
       o.prob_score AS old_score, n.prob_score AS new_score,
       CASE WHEN o.user_id IS NULL THEN 'added' WHEN n.user_id IS NULL THEN 'removed'
            WHEN o.prob_score = n.prob_score THEN 'same' ELSE 'changed' END AS change
FROM ({build_scoring_ctes("2025-04-30")} SELECT * FROM audience) o
FULL JOIN ({BATCH_AUDIENCE}) n
  ON o.user_id = n.user_id AND o.batch_id IS NOT DISTINCT FROM n.batch_id"""

LATE_CORRECTIONS = f"""
SELECT user_id, target_id, o.prob_score AS old_score, n.prob_score AS new_score
FROM ({PROPENSITY_SCORES}) n
LEFT JOIN (
  WITH browses AS (SELECT * FROM main.browses WHERE loaded_at < '2025-05-01'),
       bids AS (SELECT * FROM main.bids WHERE loaded_at < '2025-05-01')
  SELECT * FROM ({PROPENSITY_SCORES})
) o USING (user_id, target_id)
WHERE o.prob_score IS DISTINCT FROM n.prob_score"""

COMPLETED_QUEUE = f"""{SCORING_CTES}
SELECT * REPLACE (
  CASE WHEN batch_id IN (SELECT batch_id FROM claim) THEN 1
       WHEN status = 0 AND {_IS_LEAF} THEN 2 ELSE status END AS status)
FROM work_queue"""

REQUEST_VERDICTS = f"""
SELECT *, count(*) AS copies,
  CASE WHEN event_name IS NULL OR concept_name IS NULL OR event_date IS NULL THEN 'no_campaign'
       WHEN coalesce(attr_type, '') = '' OR coalesce(attr_value, '') = '' THEN 'no_attribute'
       WHEN attr_type != 'leaf' THEN 'not_leaf'
       WHEN NOT {_IS_ID} THEN 'bad_id'
       WHEN {_TARGET} NOT IN (SELECT target_id FROM related_categories) THEN 'no_related'
       ELSE 'ok' END AS verdict
FROM (SELECT * REPLACE (trim(attr_type, ' ') AS attr_type, trim(attr_value, ' ') AS attr_value)
      FROM campaign_requests)
GROUP BY event_name, concept_name, event_date, attr_type, attr_value"""

BROWSE_FUNNEL = f"""{SCORING_CTES},
s2 AS (SELECT * FROM browses WHERE browse_date BETWEEN '2025-04-21' AND '2025-04-30'),
s3 AS (SELECT * FROM s2 WHERE site IN (0, 100)),
s4 AS (SELECT * FROM s3 WHERE category_id IN (SELECT browse_category FROM lists)),
s5 AS (SELECT * FROM s4 WHERE user_id IN (SELECT user_id FROM cohort_users))
SELECT 1 AS stage_no, 'all' AS stage, count(*) AS row_count, count(DISTINCT user_id) AS users
FROM browses
UNION ALL SELECT 2, 'window', count(*), count(DISTINCT user_id) FROM s2
UNION ALL SELECT 3, 'site', count(*), count(DISTINCT user_id) FROM s3
UNION ALL SELECT 4, 'related', count(*), count(DISTINCT user_id) FROM s4
UNION ALL SELECT 5, 'cohort', count(*), count(DISTINCT user_id) FROM s5"""

TARGET_COVERAGE = f"""{SCORING_CTES}
SELECT target_id, count(DISTINCT batch_id) AS batches,
  (SELECT count(DISTINCT rank_no) FROM lists WHERE target_id = c.target_id) AS related_ranks,
  (SELECT count(*) FROM scores WHERE target_id = c.target_id) AS scored,
  (SELECT count(*) FROM scores WHERE target_id = c.target_id)
    - (SELECT count(*) FROM kept WHERE target_id = c.target_id) AS suppressed
FROM claim c GROUP BY target_id"""

REACH_BY_WINDOW = f"""{SCORING_CTES},
seen AS (
  SELECT DISTINCT target_id, rank_no, user_id, DATE '2025-05-01' - browse_date AS age
  FROM browses JOIN lists ON category_id = browse_category
  WHERE site IN (0, 100) AND user_id IN (SELECT user_id FROM cohort_users)
), grid AS (
  SELECT *, unnest([5, 10, 20]) AS max_rank
  FROM (SELECT DISTINCT target_id, unnest([1, 3, 10, 20]) AS days FROM claim)
)
SELECT g.target_id, days, max_rank, count(DISTINCT user_id) AS users
FROM grid g LEFT JOIN seen s
  ON g.target_id = s.target_id AND age BETWEEN 1 AND days AND rank_no BETWEEN 1 AND max_rank
GROUP BY ALL"""

EXACT_TARGET_REACH = f"""{SCORING_CTES}
SELECT target_id, count(DISTINCT r.category_id)::INT AS categories,
       count(DISTINCT user_id) AS reach
FROM (SELECT DISTINCT target_id, if(rank_no BETWEEN 1 AND 20, browse_category, NULL) AS category_id
      FROM related_categories) r
LEFT JOIN (SELECT DISTINCT * FROM counted WHERE signal = 'browse') b
  ON r.category_id = b.category_id
GROUP BY ALL"""

AUDIENCE_SUMMARY = f"""{SCORING_CTES}
SELECT c.batch_id, targets, count(user_id) AS users, count(*) FILTER (prob_score >= 0.5) AS likely,
       count(*) FILTER (prob_score >= 0.99) AS very_likely, avg(prob_score) AS mean_score
FROM (SELECT batch_id, count(*) AS targets FROM claim GROUP BY ALL) c
LEFT JOIN audience a ON a.batch_id IS NOT DISTINCT FROM c.batch_id
GROUP BY ALL"""

AUDIENCE_REASONS = f"""{SCORING_CTES}
SELECT batch_id, user_id, prob_score, target_id, browse_ranks, bid_ranks, browse_top5, bid_top5,
       count(*) OVER (PARTITION BY batch_id, user_id) AS targets
FROM scores SEMI JOIN kept USING (user_id, target_id) JOIN claim USING (target_id)
QUALIFY row_number()
  OVER (PARTITION BY batch_id, user_id ORDER BY prob_score DESC, target_id) = 1"""

AUDIENCE_OVERLAP = f"""{SCORING_CTES},
sized AS (SELECT batch_id, user_id, count(*) OVER (PARTITION BY batch_id) AS users FROM audience)
SELECT a.batch_id AS batch_a, b.batch_id AS batch_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared, count(*) / (a.users + b.users - count(*)) AS overlap
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.batch_id < b.batch_id
GROUP BY 1, 2, 3, 4"""

TOP_USERS = f"""{SCORING_CTES}
SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY prob_score DESC, user_id)::INT AS place
FROM audience QUALIFY place <= 100"""

BEST_BATCH_PER_USER = f"""{SCORING_CTES}
SELECT user_id, batch_id, prob_score, count(*) OVER (PARTITION BY user_id) AS batches
FROM audience WHERE batch_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY prob_score DESC, batch_id) = 1"""

AUDIENCE_MESSAGES = SCORING_CTES + """
SELECT batch_id, user_id,
       replace(replace('Member ' || user_id || ': ' || coalesce(event_name, '${event}')
                         || ' (${concept}) starts ${date}.',
                       '${concept}', coalesce(concept_name, '${concept}')),
               '${date}', coalesce(event_date::VARCHAR, '${date}')) AS message
FROM audience JOIN campaign_batches USING (batch_id)"""

WIDENED_AUDIENCE = f"""{SCORING_CTES},
walk AS (
  SELECT target_id, target_id AS category_id, 0 AS hops FROM claim
  UNION
  SELECT w.target_id, browse_category, hops + 1
  FROM walk w JOIN related_categories r ON r.target_id = w.category_id
  WHERE hops < 4 AND rank_no BETWEEN 1 AND 3
)
SELECT target_id, user_id, min(hops) AS hops
FROM walk JOIN (SELECT DISTINCT * FROM counted WHERE signal = 'browse') USING (category_id)
GROUP BY ALL"""

_PROPAGATION_STEPS = "".join(f""",
total_{step} AS MATERIALIZED (
  SELECT category_id, sum(score / categories) AS total, count(*) AS users
  FROM edges JOIN step_{step - 1} USING (user_id) GROUP BY ALL
), step_{step} AS MATERIALIZED (
  SELECT user_id, is_buyer, categories, 0.85 * sum(total / users) + 0.15 * min(score) AS score
  FROM edges JOIN total_{step} USING (category_id) JOIN step_0 USING (user_id) GROUP BY 1, 2, 3
)""" for step in range(1, 11))
LOOKALIKE_SCORES = f"""{SCORING_CTES},
edges AS MATERIALIZED (
  SELECT DISTINCT user_id, category_id FROM browses
  WHERE user_id IS NOT NULL AND category_id IS NOT NULL
), linked AS (
  SELECT user_id, count(*) AS categories, EXISTS (
    SELECT 1 FROM purchases p
    WHERE p.user_id = e.user_id AND category_id IN (SELECT target_id FROM claim)
      AND site IN (0, 100) AND purchase_date BETWEEN '2025-04-03' AND '2025-04-30') AS is_buyer
  FROM edges e GROUP BY user_id
), step_0 AS MATERIALIZED (
  SELECT *, if(is_buyer, 1 / (SELECT count(*) FROM linked WHERE is_buyer), 0) AS score FROM linked
){_PROPAGATION_STEPS}
SELECT user_id, is_buyer, score FROM step_10"""
