SELECT batch_id, sale_id, store_id, product_id, is_valid_record, file_id, row_no, _group_rows - 1 AS duplicates
FROM ranked WHERE _rn = 1
