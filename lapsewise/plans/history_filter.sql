WITH anchors AS (SELECT max("Date") - INTERVAL 60 DAY AS cutoff FROM transactions)
SELECT t.* FROM transactions t, anchors a WHERE t."Date" <= a.cutoff
