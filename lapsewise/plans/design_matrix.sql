WITH snapshot AS (
-- Labelled customer snapshot at horizon 60, written in join form:
-- the label counts look-ahead rows after each customer's last history order.
WITH anchors AS (
    SELECT max("Date") - INTERVAL 60 DAY AS cutoff FROM transactions
),
hist AS (
    SELECT t.* FROM transactions t, anchors a
    WHERE t.Customer_ID IS NOT NULL AND t."Date" <= a.cutoff
),
feat AS (
    SELECT Customer_ID,
           CAST(count(DISTINCT Order_ID) AS BIGINT) AS orders_count,
           CAST(coalesce(sum(Total_Amount), 0) AS DOUBLE) AS total_spend,
           avg(Total_Amount) AS avg_order_value,
           CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS total_quantity,
           avg(Quantity) AS avg_quantity,
           avg(Discount_Amount) AS avg_discount,
           avg(Session_Duration_Minutes) AS avg_session_duration,
           avg(Pages_Viewed) AS avg_pages_viewed,
           avg(Delivery_Time_Days) AS avg_delivery_time,
           avg(Customer_Rating) AS avg_rating,
           avg(Unit_Price) AS avg_unit_price,
           CAST(quantile_cont(Age, 0.5) AS DOUBLE) AS age,
           mode(Gender ORDER BY Gender) AS gender,
           mode(City ORDER BY City) AS city,
           mode(Product_Category ORDER BY Product_Category) AS preferred_category,
           mode(Payment_Method ORDER BY Payment_Method) AS preferred_payment,
           mode(Device_Type ORDER BY Device_Type) AS preferred_device,
           mode(Is_Returning_Customer ORDER BY Is_Returning_Customer) AS is_returning,
           max("Date") AS last_order_date
    FROM hist GROUP BY Customer_ID
),
ahead AS (
    SELECT f.Customer_ID, count(t.Customer_ID) AS lookahead_rows
    FROM feat f LEFT JOIN transactions t
      ON t.Customer_ID = f.Customer_ID
     AND t."Date" > f.last_order_date
     AND t."Date" <= f.last_order_date + INTERVAL 60 DAY
    GROUP BY f.Customer_ID
)
SELECT f.*,
       CAST(floor((epoch_us(a.cutoff) - epoch_us(f.last_order_date)) / 86400000000) AS INTEGER) AS recency_days,
       CAST(CASE WHEN h.lookahead_rows = 0 THEN 1 ELSE 0 END AS INTEGER) AS churn
FROM feat f JOIN ahead h USING (Customer_ID), anchors a
),
num AS (
SELECT Customer_ID, 'orders_count' AS feature, 0 AS position, CAST(orders_count AS DOUBLE) AS x FROM snapshot
UNION ALL
SELECT Customer_ID, 'total_spend' AS feature, 1 AS position, CAST(total_spend AS DOUBLE) AS x FROM snapshot
UNION ALL
SELECT Customer_ID, 'avg_order_value' AS feature, 2 AS position, CAST(avg_order_value AS DOUBLE) AS x FROM snapshot
UNION ALL
SELECT Customer_ID, 'total_quantity' AS feature, 3 AS position, CAST(total_quantity AS DOUBLE) AS x FROM snapshot
UNION ALL
SELECT Customer_ID, 'avg_quantity' AS feature, 4 AS position, CAST(avg_quantity AS DOUBLE) AS x FROM snapshot
UNION ALL
SELECT Customer_ID, 'avg_discount' AS feature, 5 AS position, CAST(avg_discount AS DOUBLE) AS x FROM snapshot
UNION ALL
SELECT Customer_ID, 'avg_session_duration' AS feature, 6 AS position, CAST(avg_session_duration AS DOUBLE) AS x FROM snapshot
UNION ALL
SELECT Customer_ID, 'avg_pages_viewed' AS feature, 7 AS position, CAST(avg_pages_viewed AS DOUBLE) AS x FROM snapshot
UNION ALL
SELECT Customer_ID, 'avg_delivery_time' AS feature, 8 AS position, CAST(avg_delivery_time AS DOUBLE) AS x FROM snapshot
UNION ALL
SELECT Customer_ID, 'avg_rating' AS feature, 9 AS position, CAST(avg_rating AS DOUBLE) AS x FROM snapshot
UNION ALL
SELECT Customer_ID, 'avg_unit_price' AS feature, 10 AS position, CAST(avg_unit_price AS DOUBLE) AS x FROM snapshot
UNION ALL
SELECT Customer_ID, 'age' AS feature, 11 AS position, CAST(age AS DOUBLE) AS x FROM snapshot
UNION ALL
SELECT Customer_ID, 'recency_days' AS feature, 12 AS position, CAST(recency_days AS DOUBLE) AS x FROM snapshot
),
med AS (
    SELECT feature, min(position) AS position, quantile_cont(x, 0.5) AS median,
           CAST(count(*) - count(x) AS BIGINT) AS filled
    FROM num GROUP BY feature
),
filled AS (
    SELECT n.Customer_ID, n.feature, n.position, coalesce(n.x, m.median) AS x
    FROM num n JOIN med m USING (feature) WHERE m.median IS NOT NULL
),
stats AS (SELECT feature, avg(x) AS mean, stddev_pop(x) AS sd FROM filled GROUP BY feature),
std AS (
    SELECT f.Customer_ID, f.feature, f.position,
           (f.x - s.mean) / CASE WHEN s.sd = 0 OR s.sd IS NULL THEN 1 ELSE s.sd END AS value
    FROM filled f JOIN stats s USING (feature)
),
cat AS (
SELECT Customer_ID, 'gender' AS feature, 0 AS k, gender AS v FROM snapshot
UNION ALL
SELECT Customer_ID, 'city' AS feature, 1 AS k, city AS v FROM snapshot
UNION ALL
SELECT Customer_ID, 'preferred_category' AS feature, 2 AS k, preferred_category AS v FROM snapshot
UNION ALL
SELECT Customer_ID, 'preferred_payment' AS feature, 3 AS k, preferred_payment AS v FROM snapshot
UNION ALL
SELECT Customer_ID, 'preferred_device' AS feature, 4 AS k, preferred_device AS v FROM snapshot
UNION ALL
SELECT Customer_ID, 'is_returning' AS feature, 5 AS k, CASE WHEN is_returning THEN 'True' WHEN NOT is_returning THEN 'False' END AS v FROM snapshot
),
modes AS (
    SELECT feature, min(k) AS k, mode(v ORDER BY v) AS mode, CAST(count(*) - count(v) AS BIGINT) AS filled
    FROM cat GROUP BY feature
),
cfilled AS (
    SELECT c.Customer_ID, c.feature, c.k, coalesce(c.v, m.mode) AS category
    FROM cat c JOIN modes m USING (feature) WHERE m.mode IS NOT NULL
),
slots AS (
    SELECT feature, k, category, CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS slot,
           CAST(count(*) OVER (PARTITION BY feature) AS INTEGER) AS slots
    FROM (SELECT DISTINCT feature, k, category FROM cfilled)
),
kept AS (SELECT feature, row_number() OVER (ORDER BY min(position)) - 1 AS npos FROM std GROUP BY feature),
offsets AS (
    SELECT feature, k, (SELECT count(*) FROM kept)
           + coalesce(sum(max(slots)) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base
    FROM slots GROUP BY feature, k
)
SELECT s.Customer_ID, CAST(k.npos AS INTEGER) AS position, s.feature AS name, s.value
FROM std s JOIN kept k USING (feature)
UNION ALL
SELECT c.Customer_ID, CAST(o.base + sl.slot AS INTEGER) AS position, sl.feature || '=' || sl.category AS name,
       CASE WHEN c.category = sl.category THEN 1.0 ELSE 0.0 END AS value
FROM cfilled c JOIN slots sl ON sl.feature = c.feature JOIN offsets o ON o.feature = c.feature
