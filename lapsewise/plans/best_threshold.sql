WITH runs AS (SELECT run_id, model_family, cutoff, horizon_days FROM model_runs),
cur AS (
    SELECT run_id, Customer_ID, score FROM (
        SELECT s.*, row_number() OVER (PARTITION BY run_id, Customer_ID ORDER BY logged_at DESC, score_id DESC) AS rn
        FROM score_log s WHERE score IS NOT NULL AND run_id IN (SELECT run_id FROM runs)
    ) WHERE rn = 1
),
last AS (
    SELECT c.run_id, c.Customer_ID, max(t."Date") AS last_order_date
    FROM cur c JOIN runs r USING (run_id)
    JOIN transactions t ON t.Customer_ID = c.Customer_ID AND t."Date" <= r.cutoff
    GROUP BY c.run_id, c.Customer_ID
),
scored AS (
    SELECT c.run_id, c.Customer_ID, c.score,
           CASE WHEN EXISTS (SELECT 1 FROM transactions t WHERE t.Customer_ID = c.Customer_ID
                 AND t."Date" > l.last_order_date AND t."Date" <= l.last_order_date + to_days(r.horizon_days))
                THEN 0 ELSE 1 END AS label
    FROM cur c JOIN last l USING (run_id, Customer_ID) JOIN runs r USING (run_id)
),
totals AS (SELECT run_id, count(*) AS scored, sum(label) AS positives, count(*) - sum(label) AS negatives
           FROM scored GROUP BY run_id),
pts AS (
    SELECT run_id, score AS threshold, sum(label) AS pos, count(*) - sum(label) AS neg
    FROM scored GROUP BY run_id, score
),
curve AS (
    SELECT p.run_id, p.threshold, p.pos, p.neg,
           sum(p.pos) OVER (PARTITION BY p.run_id ORDER BY p.threshold DESC) AS tp,
           sum(p.neg) OVER (PARTITION BY p.run_id ORDER BY p.threshold DESC) AS fp
    FROM pts p
),
curve2 AS (
    SELECT c.*, t.scored, t.positives, t.negatives,
           c.tp / (c.tp + c.fp) AS precision,
           CASE WHEN t.positives = 0 THEN 0.0 ELSE c.tp / t.positives END AS recall
    FROM curve c JOIN totals t USING (run_id)
),
ap AS (
    SELECT run_id, CAST(max(scored) AS BIGINT) AS scored, CAST(max(positives) AS BIGINT) AS positives,
           CASE WHEN max(positives) = 0 THEN 0.0 ELSE sum(pos * precision) / max(positives) END AS average_precision
    FROM curve2 GROUP BY run_id
),
best AS (
    SELECT run_id, threshold, precision, recall, f1 FROM (
        SELECT c.*, 2 * precision * recall / (precision + recall + 1e-8) AS f1,
               row_number() OVER (PARTITION BY run_id
                                  ORDER BY 2 * precision * recall / (precision + recall + 1e-8) DESC, threshold ASC) AS rn
        FROM curve2 c
    ) WHERE rn = 1
),
decided AS (
    SELECT s.*, b.threshold, CAST(CASE WHEN s.score >= b.threshold THEN 1 ELSE 0 END AS INTEGER) AS predicted
    FROM scored s JOIN best b USING (run_id)
),
counts AS (
    SELECT run_id, max(threshold) AS threshold,
           CAST(count(*) FILTER (WHERE label = 1 AND predicted = 1) AS BIGINT) AS tp,
           CAST(count(*) FILTER (WHERE label = 0 AND predicted = 1) AS BIGINT) AS fp,
           CAST(count(*) FILTER (WHERE label = 0 AND predicted = 0) AS BIGINT) AS tn,
           CAST(count(*) FILTER (WHERE label = 1 AND predicted = 0) AS BIGINT) AS fn
    FROM decided GROUP BY run_id
)
SELECT * FROM best
