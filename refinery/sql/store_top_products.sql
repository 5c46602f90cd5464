SELECT t.store_id, CAST(t.rank AS INTEGER) AS rank, t.product_id, c.product_name, t.revenue
FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id) AS rank
      FROM (SELECT store_id, product_id, sum(coalesce(amount, 0.0)) AS revenue FROM silver GROUP BY 1, 2)) t
LEFT JOIN catalog c ON t.product_id = c.product_id
WHERE t.rank <= 3
