WITH anchors AS (
    SELECT max("Date") AS max_date, max("Date") - INTERVAL 60 DAY AS cutoff FROM transactions
),
hist AS (
    SELECT t.* FROM transactions t, anchors a
    WHERE t.Customer_ID IS NOT NULL AND t."Date" <= a.cutoff
)
SELECT a.max_date, a.cutoff,
       (SELECT count(*) FROM hist) AS history_rows,
       (SELECT count(DISTINCT Customer_ID) FROM hist) AS customers
FROM anchors a
