SELECT CAST(row_number() OVER (ORDER BY Total_Revenue DESC, entity_id) AS INTEGER) AS rank, entity_id, Total_Revenue,
       Transaction_Count, Average_Transaction, Quality_Score
FROM entity_summary ORDER BY Total_Revenue DESC, entity_id LIMIT 10
