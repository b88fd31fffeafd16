WITH anchors AS (
    SELECT max("Date") AS max_date, max("Date") - INTERVAL 60 DAY AS cutoff FROM transactions
),
hist AS (
    SELECT t.* FROM transactions t, anchors a
    WHERE t.Customer_ID IS NOT NULL AND t."Date" <= a.cutoff
),
last AS (SELECT Customer_ID, max("Date") AS last_order_date FROM hist GROUP BY Customer_ID)
SELECT t.Customer_ID, t.Order_ID, t."Date", l.last_order_date
FROM transactions t JOIN last l ON t.Customer_ID = l.Customer_ID
WHERE t."Date" > l.last_order_date AND t."Date" <= l.last_order_date + INTERVAL 60 DAY
