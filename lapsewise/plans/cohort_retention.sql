WITH lines AS (
    SELECT Customer_ID, CAST(date_trunc('month', "Date") AS DATE) AS month
    FROM transactions WHERE Customer_ID IS NOT NULL AND "Date" IS NOT NULL
),
cohort AS (SELECT Customer_ID, min(month) AS cohort_month FROM lines GROUP BY Customer_ID),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month),
grid AS (
    SELECT s.cohort_month, s.cohort_size, CAST(o.m AS INTEGER) AS month_offset
    FROM sizes s, (SELECT max(month) AS last_month FROM lines) x,
         range(0, 1000) o(m)
    WHERE o.m <= date_diff('month', s.cohort_month, x.last_month)
),
act AS (
    SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, l.month) AS INTEGER) AS month_offset,
           count(DISTINCT l.Customer_ID) AS active
    FROM lines l JOIN cohort c USING (Customer_ID) GROUP BY 1, 2
)
SELECT g.cohort_month, g.month_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.active, 0) AS BIGINT) AS active, coalesce(a.active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a USING (cohort_month, month_offset)
