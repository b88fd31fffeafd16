WITH anchors AS (
    SELECT max("Date") AS max_date, max("Date") - INTERVAL 60 DAY AS cutoff FROM transactions
),
hist AS (
    SELECT t.* FROM transactions t, anchors a
    WHERE t.Customer_ID IS NOT NULL AND t."Date" <= a.cutoff
)
SELECT DISTINCT h.Customer_ID,
       CAST(CASE WHEN EXISTS (
           SELECT 1 FROM transactions t
           WHERE t.Customer_ID = h.Customer_ID AND t."Date" > a.cutoff
             AND t."Date" <= a.cutoff + INTERVAL 60 DAY) THEN 0 ELSE 1 END AS INTEGER) AS churn_cutoff_anchor
FROM hist h, anchors a
