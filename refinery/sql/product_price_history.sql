SELECT product_id, product_name, category, price, cost, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) IS NULL AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY product_id, updated_at
                                   ORDER BY uploaded_at DESC NULLS LAST, file_id DESC, row_no DESC) AS rn FROM feed_up)
WHERE rn = 1
