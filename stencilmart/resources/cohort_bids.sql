-- Each cohort user's bids on :sites in the :days days before :run_date, under a :label.
-- :database must hold the tables bids and cohort_users; the staging table carries the :prefix.

CREATE TABLE IDENTIFIER(:database || '.' || :prefix || '_staged_bids') USING parquet AS
SELECT user_id, item_id, bid_date
FROM IDENTIFIER(:database || '.bids')
WHERE site IN (:sites) AND bid_date >= date_sub(:run_date, :days) AND bid_date < :run_date;

SELECT :prefix AS prefix, user_id, :run_date AS run_date, :label AS label,
       count(*) AS bid_count, count(DISTINCT item_id) AS items, max(bid_date) AS last_bid
FROM IDENTIFIER(:database || '.' || :prefix || '_staged_bids')
GROUP BY user_id
HAVING user_id IN (SELECT user_id FROM IDENTIFIER(:database || '.cohort_users'));

DROP TABLE IDENTIFIER(:database || '.' || :prefix || '_staged_bids');
