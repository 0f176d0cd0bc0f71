-- Two reports on the home market's purchases: who buys most, and how many buy each day.
-- :database must hold the table purchases.

CREATE TABLE IDENTIFIER(:database || '.home_purchases') USING parquet AS
SELECT user_id, purchase_date, site FROM IDENTIFIER(:database || '.purchases') WHERE site = 0;

INSERT INTO IDENTIFIER(:database || '.home_purchases')
SELECT user_id, purchase_date, site FROM IDENTIFIER(:database || '.purchases') WHERE site = 100;

SELECT user_id, count(*) AS purchase_count
FROM IDENTIFIER(:database || '.home_purchases')
GROUP BY user_id
ORDER BY purchase_count DESC, user_id NULLS LAST;

SELECT purchase_date, site, count(DISTINCT user_id) AS buyers
FROM IDENTIFIER(:database || '.home_purchases')
GROUP BY purchase_date, site
ORDER BY purchase_date DESC NULLS LAST, site NULLS LAST;

DROP TABLE IDENTIFIER(:database || '.home_purchases');
