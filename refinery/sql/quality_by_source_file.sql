SELECT b.file_id, b.file_name, b.batch_id, b.bronze_rows,
       coalesce(n.null_key_rows, 0) AS null_key_rows, coalesce(d.duplicate_rows, 0) AS duplicate_rows,
       coalesce(s.silver_rows, 0) AS silver_rows, coalesce(s.valid_rows, 0) AS valid_rows, coalesce(s.invalid_rows, 0) AS invalid_rows
FROM (SELECT file_id, any_value(source_file) AS file_name, any_value(batch_id) AS batch_id, count(*) AS bronze_rows FROM bronze GROUP BY file_id) b
LEFT JOIN (SELECT file_id, count(*) AS null_key_rows FROM bronze WHERE sale_id IS NULL OR store_id IS NULL OR product_id IS NULL GROUP BY file_id) n USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS duplicate_rows FROM ranked WHERE _rn > 1 GROUP BY file_id) d USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS silver_rows, count(*) FILTER (WHERE is_valid_record) AS valid_rows,
                  count(*) FILTER (WHERE NOT is_valid_record) AS invalid_rows FROM silver GROUP BY file_id) s USING (file_id)
