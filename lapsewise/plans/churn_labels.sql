WITH anchors AS (
    SELECT max("Date") AS max_date, max("Date") - INTERVAL 60 DAY AS cutoff FROM transactions
),
hist AS (
    SELECT t.* FROM transactions t, anchors a
    WHERE t.Customer_ID IS NOT NULL AND t."Date" <= a.cutoff
),
last AS (SELECT Customer_ID, max("Date") AS last_order_date FROM hist GROUP BY Customer_ID),
ahead AS (
    SELECT l.Customer_ID, count(t.Customer_ID) AS lookahead_rows
    FROM last l LEFT JOIN transactions t
      ON t.Customer_ID = l.Customer_ID AND t."Date" > l.last_order_date
     AND t."Date" <= l.last_order_date + INTERVAL 60 DAY
    GROUP BY l.Customer_ID
)
SELECT Customer_ID, CAST(lookahead_rows AS BIGINT) AS lookahead_rows,
       CAST(CASE WHEN lookahead_rows = 0 THEN 1 ELSE 0 END AS INTEGER) AS churn
FROM ahead
