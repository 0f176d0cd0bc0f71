-- The scoring job as a Spark SQL template, for teams that prefer to maintain it as SQL.
-- Parameters: database, prefix, sites and run_date. The job adds the windows, max_rank and the
-- model's coefficients, as given or by default, as well as run_id and tasks. It drops the
-- staging tables, whose names end in the run id.
-- Repeat table 1 lists the browse ranks that count and table 2 the bid ranks.
-- Both have the columns rank and column.

-- Stop if listing rows disagree about an item.
SELECT raise_error('conflicting rows for item ' || item_id) AS conflict
FROM (SELECT DISTINCT * FROM ${database}.listings WHERE item_id IS NOT NULL)
GROUP BY item_id HAVING count(*) > 1;

CREATE TABLE ${database}.${prefix}stage_claim_${run_id} USING parquet AS
SELECT DISTINCT batch_id, try_cast(trim(attr_value) AS BIGINT) AS target_id
FROM ${database}.work_queue
WHERE status = 0 AND trim(attr_type) = 'leaf' AND attr_value RLIKE r'\A *[0-9]{1,18} *\z';

-- One row per user, signal and category, however busy the user was. An item's bids are cut into
-- slices by user, and each slice looks up the listing, so no task gets all bids of a busy item.
CREATE TABLE ${database}.${prefix}stage_activity_${run_id} USING parquet AS
WITH usable_listings AS (
  SELECT DISTINCT item_id, category_id
  FROM ${database}.listings
  WHERE site IN (${sites}) AND end_date >= DATE '${run_date}' - ${bid_days} - 1
), recent_bids AS (
  SELECT DISTINCT user_id, item_id, pmod(xxhash64(user_id), ${tasks}) AS slice_no
  FROM ${database}.bids
  WHERE site IN (${sites}) AND end_date >= DATE '${run_date}' - ${bid_days} - 1
    AND bid_date >= DATE '${run_date}' - ${bid_days} AND bid_date < DATE '${run_date}'
), listed_slices AS (
  SELECT *
  FROM (SELECT DISTINCT item_id, slice_no FROM recent_bids) JOIN usable_listings USING (item_id)
), activity AS (
  SELECT DISTINCT 'browse' AS signal, user_id, category_id
  FROM ${database}.browses
  WHERE site IN (${sites})
    AND browse_date >= DATE '${run_date}' - ${browse_days} AND browse_date < DATE '${run_date}'
  UNION ALL
  SELECT DISTINCT 'bid', user_id, category_id
  FROM recent_bids JOIN listed_slices USING (item_id, slice_no)
)
SELECT *
FROM activity SEMI JOIN (SELECT DISTINCT user_id FROM ${database}.cohort_users) USING (user_id)
WHERE category_id IS NOT NULL;

-- The new audience is written to a folder of its own, which outlives this staging table.
CREATE TABLE ${database}.${prefix}stage_audience_${run_id}
  (batch_id BIGINT, user_id BIGINT, prob_score DOUBLE)
USING parquet LOCATION '${prefix}sql_audience/version_${run_id}';

WITH links AS (
  SELECT target_id, if(rank_no <= ${max_rank}, rank_no, -1) AS rank_no,
         stack(2, 'browse', browse_category, 'bid', bid_category) AS (signal, category_id)
  FROM ${database}.related_categories
  SEMI JOIN ${database}.${prefix}stage_claim_${run_id} USING (target_id)
), active_ranks AS (
  SELECT user_id, target_id
${repeat order=1}    , max(int(signal = 'browse' AND rank_no = ${rank})) AS ${column}${/repeat}
${repeat order=2}    , max(int(signal = 'bid' AND rank_no = ${rank})) AS ${column}${/repeat}
  FROM (
    SELECT /*+ REPARTITION(${tasks}, user_id) */ *
    FROM ${database}.${prefix}stage_activity_${run_id}
  )
  JOIN links USING (signal, category_id)
  GROUP BY user_id, target_id
), features AS (
  SELECT user_id, target_id,
    0
${repeat order=1}      + ${column}${/repeat}
    AS browse_ranks,
    0
${repeat order=2}      + ${column}${/repeat}
    AS bid_ranks,
    0
${repeat order=1}      | if(${rank} <= 5, ${column}, 0)${/repeat}
    AS browse_top5,
    0
${repeat order=2}      | if(${rank} <= 5, ${column}, 0)${/repeat}
    AS bid_top5
  FROM active_ranks
), scores AS (
  SELECT user_id, target_id,
         ${intercept}D + ${w_browse_ranks}D * browse_ranks + ${w_bid_ranks}D * bid_ranks
           + ${w_browse_top5}D * browse_top5 + ${w_bid_top5}D * bid_top5 AS z
  FROM features
), requested AS (
  SELECT try_cast(trim(attr_value) AS BIGINT) AS category_id
  FROM ${database}.campaign_requests
  WHERE trim(attr_type) = 'leaf' AND attr_value RLIKE r'\A *[0-9]{1,18} *\z'
), baskets AS (
  SELECT user_id AS buyer_id, collect_set(category_id) AS bought
  FROM ${database}.purchases SEMI JOIN requested USING (category_id)
  WHERE site IN (${sites})
    AND purchase_date >= DATE '${run_date}' - ${purchase_days}
    AND purchase_date < DATE '${run_date}'
  GROUP BY user_id
)
INSERT INTO ${database}.${prefix}stage_audience_${run_id}
SELECT batch_id, user_id, round(1 / round(1 + exp(-round(max(z), 5)), 5), 6)
FROM scores
ANTI JOIN baskets ON user_id = buyer_id AND array_contains(bought, target_id)
JOIN ${database}.${prefix}stage_claim_${run_id} USING (target_id)
GROUP BY batch_id, user_id;

-- Publish: readers switch from the previous audience to the new one in a single step.
CREATE TABLE IF NOT EXISTS ${database}.${prefix}sql_audience
  (batch_id BIGINT, user_id BIGINT, prob_score DOUBLE)
USING parquet LOCATION '${prefix}sql_audience/version_${run_id}';

ALTER TABLE ${database}.${prefix}sql_audience
SET LOCATION '${prefix}sql_audience/version_${run_id}';
