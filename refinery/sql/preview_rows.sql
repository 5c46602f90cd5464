SELECT file_id, CAST(position AS INTEGER) AS position, row_no, sale_id, name, amount, quantity, sale_date, phone, email,
       store_id, product_id, status, note
FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY row_no) AS position FROM receipts)
WHERE position <= 5
