SELECT strftime(First_Seen, '%Y-%m') AS period, sum(Total_Revenue) AS Total_Revenue,
       count(DISTINCT entity_id) AS Customer_Count, avg(Total_Revenue) AS Avg_Revenue_Per_Customer
FROM entity_summary WHERE First_Seen IS NOT NULL GROUP BY 1 ORDER BY 1
