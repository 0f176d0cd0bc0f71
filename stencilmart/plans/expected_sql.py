"""DuckDB reference SQL that gives the expected results of the parameterised queries in tests."""

BUSY_CATEGORIES = """
SELECT category_id, 'it''s; 100%' AS label, count(*) AS browse_count,
       count(DISTINCT user_id) AS users, max(browse_date) AS last_date
FROM browses
WHERE site IN (0, 100) AND browse_date BETWEEN '2025-04-21' AND '2025-04-30'
  AND category_id IS NOT NULL
GROUP BY 1 HAVING browse_count >= 2"""

DAILY_PURCHASES_BY_REGION = """
SELECT CASE WHEN site IN (0, 100) THEN 'home' WHEN site IN (7, 21) THEN 'north'
            ELSE 'rest' END AS prefix,
       purchase_date, count(*) AS purchase_count, count(DISTINCT user_id) AS buyers
FROM purchases GROUP BY ALL"""

USER_RECENCY = """
SELECT user_id,
       count(*) FILTER (browse_date = '2025-04-30') AS d1,
       count(*) FILTER (browse_date BETWEEN '2025-04-28' AND '2025-04-30') AS d3,
       count(*) FILTER (browse_date BETWEEN '2025-04-21' AND '2025-04-30') AS d10,
       count(*) FILTER (browse_date BETWEEN '2025-04-11' AND '2025-04-30') AS d20,
       max(browse_date) FILTER (site = 0) AS last_site_0,
       max(browse_date) FILTER (site = 100) AS last_site_100
FROM browses WHERE user_id IS NOT NULL GROUP BY 1"""

RECENT_COHORT_PURCHASES = """
SELECT category_id, 'recent; cohort' AS label, count(*) AS purchase_count,
       count(DISTINCT user_id) AS buyers
FROM purchases
WHERE site IN (0, 100) AND purchase_date BETWEEN '2025-04-03' AND '2025-04-30'
  AND user_id IN (SELECT user_id FROM cohort_users)
GROUP BY 1"""

COHORT_BID_REPORTS = """
SELECT prefix, user_id, run_date, label, count(*) AS bid_count, count(DISTINCT item_id) AS items,
       max(bid_date) AS last_bid
FROM (VALUES ('home', DATE '2025-05-01', 90, [0, 100], 'it''s 0,100; ok'),
             ('north', DATE '2025-04-15', 28, [7], '007'),
             ('idle', DATE '2025-05-01', 90, [], 'none')) runs(prefix, run_date, n, sites, label)
JOIN bids ON list_contains(sites, site) AND bid_date BETWEEN run_date - n AND run_date - 1
WHERE user_id IN (SELECT user_id FROM cohort_users)
GROUP BY ALL"""

PURCHASE_REPORT_LOG = """
WITH home AS (SELECT * FROM purchases WHERE site IN (0, 100)),
buyers AS (SELECT user_id, count(*) AS n FROM home GROUP BY ALL),
days AS (SELECT purchase_date, site, count(DISTINCT user_id) AS n FROM home GROUP BY ALL)
SELECT 1 AS statement_no, 0::BIGINT AS row_no, count(*) AS row_count, NULL::VARCHAR AS reply
FROM home WHERE site = 0
UNION ALL SELECT 2, 0, count(*), NULL FROM home WHERE site = 100
UNION ALL SELECT 3, 0, count(*), NULL FROM buyers
UNION ALL SELECT 3, row_number() OVER (ORDER BY n DESC, user_id NULLS LAST), NULL,
                 coalesce(user_id::VARCHAR, 'NA') || chr(9) || n FROM buyers
UNION ALL SELECT 4, 0, count(*), NULL FROM days
UNION ALL SELECT 4, row_number() OVER (ORDER BY purchase_date DESC NULLS LAST, site), NULL,
                 coalesce(purchase_date::VARCHAR, 'NA') || chr(9) || site || chr(9) || n FROM days
UNION ALL SELECT 5, 0, NULL, NULL"""
