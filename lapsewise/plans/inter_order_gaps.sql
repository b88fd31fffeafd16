WITH anchors AS (
    SELECT max("Date") AS max_date, max("Date") - INTERVAL 60 DAY AS cutoff FROM transactions
),
hist AS (
    SELECT t.* FROM transactions t, anchors a
    WHERE t.Customer_ID IS NOT NULL AND t."Date" <= a.cutoff
)
SELECT Customer_ID, CAST(count(DISTINCT "Date") AS BIGINT) AS order_times,
       CASE WHEN count(DISTINCT "Date") >= 2
            THEN (epoch_us(max("Date")) - epoch_us(min("Date"))) / 86400000000.0 / (count(DISTINCT "Date") - 1)
       END AS avg_days_between_orders
FROM hist GROUP BY Customer_ID
