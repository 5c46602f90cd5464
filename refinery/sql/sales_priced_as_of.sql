SELECT s.file_id, s.row_no, s.batch_id, s.sale_id, s.store_id, s.product_id, s.sale_date, s.amount, s.quantity,
       h.valid_from, h.list_price, h.unit_cost, s.amount - h.unit_cost * coalesce(s.quantity, 1.0) AS margin
FROM (SELECT * FROM silver WHERE sale_date IS NOT NULL) s
LEFT JOIN (
  SELECT product_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price) AS DOUBLE))
              THEN TRY_CAST(trim(price) AS DOUBLE) END AS list_price,
         cost AS unit_cost
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, updated_at
                                     ORDER BY uploaded_at DESC NULLS LAST, file_id DESC, row_no DESC) AS rn FROM feed_up)
  WHERE rn = 1
) h ON s.product_id = h.product_id AND h.valid_from <= s.sale_date AND (h.valid_to IS NULL OR s.sale_date < h.valid_to)
