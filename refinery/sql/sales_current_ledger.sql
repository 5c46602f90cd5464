SELECT sale_id, store_id, product_id, batch_id, file_id, row_no, name, amount, quantity, sale_date, raw_status,
       is_valid_record, error_reason, versions
FROM (SELECT *, count(*) OVER (PARTITION BY sale_id, store_id, product_id) AS versions,
             row_number() OVER (PARTITION BY sale_id, store_id, product_id
                                ORDER BY is_valid_record DESC, _ingestion_timestamp DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
      FROM silver)
WHERE rn = 1
