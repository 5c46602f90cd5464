SELECT CAST(3 - (grouping(store_id) + grouping(category) + grouping(month)) AS INTEGER) AS level,
       store_id, category, month, sum(amount) AS revenue, count(*) AS transactions
FROM (
  SELECT s.store_id, coalesce(nullif(lower(trim(c.category)), ''), 'unknown') AS category, strftime(s.sale_date, '%Y-%m') AS month,
         coalesce(s.amount, 0.0) AS amount
  FROM silver s LEFT JOIN catalog c ON s.product_id = c.product_id WHERE s.sale_date IS NOT NULL
)
GROUP BY ROLLUP (store_id, category, month)
