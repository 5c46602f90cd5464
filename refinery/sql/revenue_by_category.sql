SELECT category, month, sum(amount) AS revenue, count(*) AS transactions, count(*) FILTER (WHERE is_valid_record) AS valid_transactions
FROM (
  SELECT s.store_id, coalesce(nullif(lower(trim(c.category)), ''), 'unknown') AS category, strftime(s.sale_date, '%Y-%m') AS month,
         coalesce(s.amount, 0.0) AS amount, s.is_valid_record
  FROM silver s LEFT JOIN catalog c ON s.product_id = c.product_id WHERE s.sale_date IS NOT NULL
)
GROUP BY category, month
