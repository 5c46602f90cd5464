-- Shared definitions: the product feed with upload times and the current catalog.
feed_up AS (
  SELECT f.*, u.uploaded_at FROM product_feed f LEFT JOIN uploads u ON f.file_id = u.file_id
),
catalog AS (
  SELECT product_id, product_name, category, price, cost, updated_at, file_id, row_no,
         (SELECT count(*) FROM (SELECT DISTINCT product_name, category, price, cost, updated_at
                                FROM product_feed g WHERE g.product_id = r.product_id)) AS versions
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                     ORDER BY updated_at DESC, uploaded_at DESC NULLS LAST, file_id DESC, row_no DESC) AS rn
        FROM feed_up) r
  WHERE rn = 1
)
