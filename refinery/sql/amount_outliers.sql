SELECT file_id, row_no, batch_id, product_id, amount, median, mad, abs(amount - median) / mad AS score
FROM (
  SELECT v.*, m.median, quantile_cont(abs(v.amount - m.median), 0.5) OVER (PARTITION BY v.product_id) AS mad
  FROM (SELECT * FROM silver WHERE is_valid_record AND amount > 0) v
  JOIN (SELECT product_id, quantile_cont(amount, 0.5) AS median FROM silver WHERE is_valid_record AND amount > 0 GROUP BY product_id) m USING (product_id)
)
WHERE mad > 0 AND abs(amount - median) > 5 * mad
