SELECT 'store' AS kind, store_id AS id, count(*) AS lines, count(DISTINCT file_id) AS files
FROM receipts WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM outlets) GROUP BY store_id
UNION ALL
SELECT 'product', product_id, count(*), count(DISTINCT file_id)
FROM receipts WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_feed) GROUP BY product_id
