WITH cur AS (
    SELECT run_id, Customer_ID, score FROM (
        SELECT s.*, row_number() OVER (PARTITION BY run_id, Customer_ID ORDER BY logged_at DESC, score_id DESC) AS rn
        FROM score_log s WHERE score IS NOT NULL AND run_id IN (SELECT run_id FROM model_runs)
    ) WHERE rn = 1
)
SELECT run_id, CAST(rank AS INTEGER) AS rank, Customer_ID, score FROM (
    SELECT run_id, Customer_ID, score,
           row_number() OVER (PARTITION BY run_id ORDER BY score DESC, Customer_ID ASC) AS rank
    FROM cur
) WHERE rank <= 100
