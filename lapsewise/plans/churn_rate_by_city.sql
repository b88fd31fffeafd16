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
       CAST(date_diff('day', f.last_order_date, a.cutoff)
            - CASE WHEN f.last_order_date + to_days(date_diff('day', f.last_order_date, a.cutoff)) > a.cutoff
                   THEN 1 ELSE 0 END AS INTEGER) AS recency_days,
       CAST(CASE WHEN h.lookahead_rows = 0 THEN 1 ELSE 0 END AS INTEGER) AS churn
FROM feat f JOIN ahead h USING (Customer_ID), anchors a
)
SELECT city, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(churn) AS BIGINT) AS churners, sum(churn) / count(*) AS churn_rate
FROM snapshot GROUP BY city
