SELECT batch_id, sale_id, store_id, product_id, is_valid_record,
       coalesce(strftime(sale_date, '%Y%m%d'), 'UNKNOWN') AS date_key,
       'ENT_' || substr(sha256(name), 1, 32) AS customer_key,
       CASE WHEN product_id IN (SELECT product_id FROM product_feed) THEN CAST(product_id AS VARCHAR) ELSE 'UNKNOWN' END AS product_key,
       CASE WHEN store_id IN (SELECT store_id FROM outlets) THEN CAST(store_id AS VARCHAR) ELSE 'UNKNOWN' END AS store_key,
       coalesce(amount, 0.0) AS amount
FROM silver
