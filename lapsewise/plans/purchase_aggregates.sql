WITH anchors AS (
    SELECT max("Date") AS max_date, max("Date") - INTERVAL 60 DAY AS cutoff FROM transactions
),
hist AS (
    SELECT t.* FROM transactions t, anchors a
    WHERE t.Customer_ID IS NOT NULL AND t."Date" <= a.cutoff
)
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
       avg(Unit_Price) AS avg_unit_price
FROM hist GROUP BY Customer_ID
