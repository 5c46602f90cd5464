, ordered AS (
  SELECT *, coalesce(amount, 0.0) AS value, lower(trim(coalesce(raw_status, ''))) AS state,
         row_number() OVER (PARTITION BY sale_id, store_id, product_id
                            ORDER BY is_valid_record DESC, _ingestion_timestamp DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
  FROM silver
),
classed AS (
  SELECT *, CASE WHEN rn > 1 THEN 'repeated' WHEN NOT is_valid_record THEN 'invalid'
                 WHEN state IN ('returned', 'cancelled') THEN 'reversed' ELSE 'net' END AS class
  FROM ordered
)
SELECT strftime(sale_date, '%Y-%m') AS month, sum(value) AS gross_revenue,
       coalesce(sum(value) FILTER (WHERE class = 'repeated'), 0) AS repeated_revenue,
       coalesce(sum(value) FILTER (WHERE class = 'invalid'), 0) AS invalid_revenue,
       coalesce(sum(value) FILTER (WHERE class = 'reversed'), 0) AS reversed_revenue,
       coalesce(sum(value) FILTER (WHERE class = 'net'), 0) AS net_revenue,
       count(*) AS transactions, count(*) FILTER (WHERE class = 'net') AS net_transactions
FROM classed GROUP BY month
