WITH anchors AS (
    SELECT max("Date") AS max_date, max("Date") - INTERVAL 60 DAY AS cutoff FROM transactions
),
hist AS (
    SELECT t.* FROM transactions t, anchors a
    WHERE t.Customer_ID IS NOT NULL AND t."Date" <= a.cutoff
),
last AS (SELECT Customer_ID, max("Date") AS last_order_date FROM hist GROUP BY Customer_ID)
SELECT l.Customer_ID, l.last_order_date,
       CAST(floor((epoch_us(a.cutoff) - epoch_us(l.last_order_date)) / 86400000000) AS INTEGER) AS recency_days
FROM last l, anchors a
