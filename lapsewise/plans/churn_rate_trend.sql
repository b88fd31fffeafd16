WITH cuts AS (
    SELECT CAST(c AS TIMESTAMP) AS cutoff
    FROM range(TIMESTAMP '2023-02-01', TIMESTAMP '2100-01-01', INTERVAL 1 MONTH) r(c)
    WHERE c + INTERVAL 60 DAY <= (SELECT max("Date") FROM transactions)
),
hist AS (
    SELECT c.cutoff, t.* FROM cuts c JOIN transactions t
      ON t.Customer_ID IS NOT NULL AND t."Date" <= c.cutoff
),
agg AS (
    SELECT cutoff, Customer_ID, CAST(count(DISTINCT Order_ID) AS BIGINT) AS orders_count,
           CAST(coalesce(sum(Total_Amount), 0) AS DOUBLE) AS total_spend, max("Date") AS last_order_date
    FROM hist GROUP BY cutoff, Customer_ID
),
snaps AS (
    SELECT a.*,
           CAST(floor((epoch_us(a.cutoff) - epoch_us(a.last_order_date)) / 86400000000) AS INTEGER) AS recency_days,
           CAST(CASE WHEN EXISTS (SELECT 1 FROM transactions t WHERE t.Customer_ID = a.Customer_ID
                 AND t."Date" > a.last_order_date AND t."Date" <= a.last_order_date + INTERVAL 60 DAY)
                THEN 0 ELSE 1 END AS INTEGER) AS churn
    FROM agg a
)
SELECT cutoff, CAST(count(*) AS BIGINT) AS customers, CAST(sum(churn) AS BIGINT) AS churners,
       sum(churn) / count(*) AS churn_rate
FROM snaps GROUP BY cutoff
