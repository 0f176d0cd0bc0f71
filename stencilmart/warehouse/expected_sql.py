"""DuckDB reference queries used to test the results of the table jobs and profiles."""

DISTINCT_VIEWS = "SELECT DISTINCT user_id, item_id, category_id FROM browses"

USER_TOTALS = """
SELECT user_id, browse_count, purchase_count, last_browse, last_purchase
FROM (SELECT user_id, count(*) AS browse_count, max(browse_date) AS last_browse
      FROM browses GROUP BY 1)
JOIN (SELECT user_id, count(*) AS purchase_count, max(purchase_date) AS last_purchase
      FROM purchases GROUP BY 1) USING (user_id)"""

ACTIVITY_LOG = """
SELECT 'browse' AS kind, user_id, item_id, category_id, browse_date AS activity_date, site
FROM browses
UNION ALL SELECT 'bid', user_id, item_id, NULL, bid_date, site FROM bids
UNION ALL SELECT 'purchase', user_id, NULL, category_id, purchase_date, site FROM purchases"""

BIDS_WITH_CATEGORY = """
SELECT user_id, item_id, bid_date, category_id
FROM bids LEFT JOIN (
  SELECT DISTINCT item_id, category_id FROM listings
  WHERE site IN (0, 100) AND end_date >= '2025-01-30') USING (item_id)"""

USER_SHARDS = """
SELECT ((user_id % 5 + 5) % 5)::INT AS shard, count(*) AS row_count,
       count(DISTINCT user_id) AS users, min(user_id) AS min_user, max(user_id) AS max_user
FROM browses WHERE user_id IS NOT NULL GROUP BY 1"""

DAILY_BROWSE_COUNTS = """
SELECT user_id, category_id, browse_date, site, count(*) AS n, max(loaded_at) AS last_loaded
FROM browses
WHERE user_id IS NOT NULL AND category_id IS NOT NULL AND browse_date IS NOT NULL
GROUP BY ALL"""

_PROFILED_COLUMNS = {
    "browses": "user_id item_id category_id browse_date site",
    "related_categories": "target_id browse_category bid_category buy_category watch_category",
}
COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({column} IS NULL) AS null_count,
               count(DISTINCT {column}) AS distinct_count,
               min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value
        FROM {table}"""
    for table, columns in _PROFILED_COLUMNS.items()
    for column in columns.split()
)

BREADTH_BANDS = """
SELECT *, CASE WHEN categories > 10 THEN 'over 10' WHEN categories > 3 THEN '4-10'
               ELSE categories::VARCHAR END AS band
FROM (
  SELECT user_id, category_id, count(*) AS n, count(*) OVER (PARTITION BY user_id) AS categories
  FROM browses WHERE user_id IS NOT NULL AND category_id IS NOT NULL GROUP BY 1, 2)"""

CONTESTED_BIDS = """
SELECT item_id, user_id, bid_date, count(*) OVER (PARTITION BY item_id) AS item_bids
FROM bids WHERE item_id IS NOT NULL QUALIFY item_bids >= 4"""

BID_LISTING_STATUSES = """
SELECT bid_date,
       CASE WHEN b.item_id IS NULL THEN 'no_item' WHEN l.item_id IS NULL THEN 'no_listing'
            WHEN category_id IS NULL THEN 'no_category'
            WHEN b.end_date IS NULL OR l.end_date IS NULL THEN 'no_end_date'
            WHEN b.end_date != l.end_date THEN 'end_differs'
            WHEN bid_date > b.end_date THEN 'bid_after_end' ELSE 'ok' END AS verdict,
       count(*) AS bid_count, count(DISTINCT b.item_id) AS item_count
FROM bids b LEFT JOIN (SELECT DISTINCT * FROM listings) l ON b.item_id = l.item_id
GROUP BY 1, 2"""
