-- What the cohort bought in the home market in the 28 days before :run_date, by category.
-- :database must hold the tables purchases and cohort_users.

CREATE TABLE IDENTIFIER(:database || '.recent_purchases') USING parquet AS
SELECT user_id, category_id
FROM IDENTIFIER(:database || '.purchases')
WHERE site = 0 AND purchase_date >= date_sub(:run_date, 28) AND purchase_date < :run_date;

-- The home market has two storefronts; this adds the second.
INSERT INTO IDENTIFIER(:database || '.recent_purchases')
SELECT user_id, category_id
FROM IDENTIFIER(:database || '.purchases')
WHERE site = 100 AND purchase_date >= date_sub(:run_date, 28) AND purchase_date < :run_date;;

CREATE TABLE IDENTIFIER(:database || '.cohort_purchases') USING parquet AS
SELECT user_id, category_id, 'recent; cohort' AS label
FROM IDENTIFIER(:database || '.recent_purchases')
WHERE user_id IN (SELECT user_id FROM IDENTIFIER(:database || '.cohort_users'));

DROP TABLE IDENTIFIER(:database || '.recent_purchases');

SELECT category_id, label, count(*) AS purchase_count, count(DISTINCT user_id) AS buyers
FROM IDENTIFIER(:database || '.cohort_purchases')
GROUP BY category_id, label;
