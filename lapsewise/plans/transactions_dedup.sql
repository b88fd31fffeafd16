SELECT "Order_ID", "Date", "Customer_ID", "Age", "Gender", "City", "Product_Category", "Unit_Price", "Quantity", "Discount_Amount", "Total_Amount", "Payment_Method", "Device_Type", "Session_Duration_Minutes", "Pages_Viewed", "Is_Returning_Customer", "Delivery_Time_Days", "Customer_Rating", CAST(count(*) AS BIGINT) AS copies
FROM transactions GROUP BY ALL
