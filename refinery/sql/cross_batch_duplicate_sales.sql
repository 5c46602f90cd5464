SELECT sale_id, store_id, product_id, count(DISTINCT batch_id) AS batches, count(*) AS rows,
       sum(coalesce(amount, 0.0)) AS amount_total,
       sum(coalesce(amount, 0.0)) - arg_min(coalesce(amount, 0.0), (_ingestion_timestamp, batch_id, NOT is_valid_record, _up, file_id, row_no)) AS extra_amount,
       count(DISTINCT amount) AS distinct_amounts
FROM (SELECT s.*, u.uploaded_at AS _up FROM silver s LEFT JOIN uploads u ON s.file_id = u.file_id)
GROUP BY sale_id, store_id, product_id HAVING count(DISTINCT batch_id) > 1
