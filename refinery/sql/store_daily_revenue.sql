SELECT s.store_id, s.sale_day, lower(trim(o.store_name)) AS store_name, s.revenue, s.transactions, s.customers
FROM (SELECT store_id, CAST(sale_date AS DATE) AS sale_day, sum(coalesce(amount, 0.0)) AS revenue, count(*) AS transactions,
             count(DISTINCT name) AS customers
      FROM silver WHERE sale_date IS NOT NULL GROUP BY 1, 2) s
LEFT JOIN outlets o ON s.store_id = o.store_id
