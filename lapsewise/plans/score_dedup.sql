WITH ranked AS (
    SELECT s.*, row_number() OVER (PARTITION BY run_id, Customer_ID ORDER BY logged_at DESC, score_id DESC) AS rn
    FROM score_log s WHERE score IS NOT NULL
),
versions AS (SELECT run_id, Customer_ID, count(DISTINCT score_id) AS versions FROM score_log GROUP BY 1, 2)
SELECT r.run_id, r.Customer_ID, r.score_id, r.logged_at, r.score, CAST(v.versions AS BIGINT) AS versions
FROM ranked r JOIN versions v ON r.run_id = v.run_id AND r.Customer_ID = v.Customer_ID
WHERE r.rn = 1
