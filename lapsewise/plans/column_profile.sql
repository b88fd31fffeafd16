SELECT 'Order_ID' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Order_ID") AS BIGINT) AS null_count, CAST(count(DISTINCT "Order_ID") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Date' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Date") AS BIGINT) AS null_count, CAST(count(DISTINCT "Date") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Customer_ID' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Customer_ID") AS BIGINT) AS null_count, CAST(count(DISTINCT "Customer_ID") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Age' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Age") AS BIGINT) AS null_count, CAST(count(DISTINCT "Age") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Gender' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Gender") AS BIGINT) AS null_count, CAST(count(DISTINCT "Gender") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'City' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("City") AS BIGINT) AS null_count, CAST(count(DISTINCT "City") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Product_Category' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Product_Category") AS BIGINT) AS null_count, CAST(count(DISTINCT "Product_Category") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Unit_Price' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Unit_Price") AS BIGINT) AS null_count, CAST(count(DISTINCT "Unit_Price") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Quantity' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Quantity") AS BIGINT) AS null_count, CAST(count(DISTINCT "Quantity") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Discount_Amount' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Discount_Amount") AS BIGINT) AS null_count, CAST(count(DISTINCT "Discount_Amount") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Total_Amount' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Total_Amount") AS BIGINT) AS null_count, CAST(count(DISTINCT "Total_Amount") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Payment_Method' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Payment_Method") AS BIGINT) AS null_count, CAST(count(DISTINCT "Payment_Method") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Device_Type' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Device_Type") AS BIGINT) AS null_count, CAST(count(DISTINCT "Device_Type") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Session_Duration_Minutes' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Session_Duration_Minutes") AS BIGINT) AS null_count, CAST(count(DISTINCT "Session_Duration_Minutes") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Pages_Viewed' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Pages_Viewed") AS BIGINT) AS null_count, CAST(count(DISTINCT "Pages_Viewed") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Is_Returning_Customer' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Is_Returning_Customer") AS BIGINT) AS null_count, CAST(count(DISTINCT "Is_Returning_Customer") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Delivery_Time_Days' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Delivery_Time_Days") AS BIGINT) AS null_count, CAST(count(DISTINCT "Delivery_Time_Days") AS BIGINT) AS distinct_count
FROM transactions
UNION ALL
SELECT 'Customer_Rating' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count("Customer_Rating") AS BIGINT) AS null_count, CAST(count(DISTINCT "Customer_Rating") AS BIGINT) AS distinct_count
FROM transactions
