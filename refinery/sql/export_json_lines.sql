SELECT CAST(row_number() OVER (ORDER BY Total_Sales DESC, Product) AS INTEGER) AS rank, *
FROM (
  SELECT source_file AS Product, sum(transaction_amount) AS Total_Sales, count(*) AS Transaction_Count,
         sum(transaction_amount) / count(*) AS Average_Transaction, count(*) FILTER (WHERE is_valid_record) AS Valid_Records
  FROM fact GROUP BY source_file
)
ORDER BY Total_Sales DESC, Product LIMIT 100
