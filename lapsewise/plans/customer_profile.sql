WITH anchors AS (
    SELECT max("Date") AS max_date, max("Date") - INTERVAL 60 DAY AS cutoff FROM transactions
),
hist AS (
    SELECT t.* FROM transactions t, anchors a
    WHERE t.Customer_ID IS NOT NULL AND t."Date" <= a.cutoff
)
SELECT Customer_ID,
       CAST(quantile_cont(Age, 0.5) AS DOUBLE) AS age,
       mode(Gender ORDER BY Gender) AS gender,
       mode(City ORDER BY City) AS city,
       mode(Product_Category ORDER BY Product_Category) AS preferred_category,
       mode(Payment_Method ORDER BY Payment_Method) AS preferred_payment,
       mode(Device_Type ORDER BY Device_Type) AS preferred_device,
       mode(Is_Returning_Customer ORDER BY Is_Returning_Customer) AS is_returning
FROM hist GROUP BY Customer_ID
