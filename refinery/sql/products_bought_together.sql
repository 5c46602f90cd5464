, baskets AS (
  SELECT DISTINCT name, store_id, CAST(sale_date AS DATE) AS day, product_id FROM silver
  WHERE is_valid_record AND sale_date IS NOT NULL AND name NOT IN ('', 'walk-in customer')
),
counts AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both
  FROM baskets a JOIN baskets b ON a.name = b.name AND a.store_id = b.store_id AND a.day = b.day AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, baskets_both, a.n AS baskets_a, b.n AS baskets_b,
       baskets_both * (SELECT count(*) FROM (SELECT DISTINCT name, store_id, day FROM baskets)) / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
