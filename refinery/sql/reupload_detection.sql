SELECT f.file_id, uf.file_name, o.file_id AS original_file_id, uo.file_name AS original_file_name, f.lines
FROM (SELECT file_id, count(*) AS lines FROM (SELECT DISTINCT file_id, row_no, sale_id, name, amount, quantity, sale_date, phone, email, store_id, product_id, status, note FROM receipts) GROUP BY file_id) f
JOIN uploads uf ON uf.file_id = f.file_id
JOIN LATERAL (
  SELECT g.file_id FROM (SELECT file_id, count(*) AS lines FROM (SELECT DISTINCT file_id, row_no, sale_id, name, amount, quantity, sale_date, phone, email, store_id, product_id, status, note FROM receipts) GROUP BY file_id) g
  JOIN uploads ug ON ug.file_id = g.file_id
  WHERE g.lines = f.lines AND (ug.uploaded_at < uf.uploaded_at OR (ug.uploaded_at = uf.uploaded_at AND g.file_id < f.file_id))
    AND NOT EXISTS (
      (SELECT row_no, sale_id, name, amount, quantity, sale_date, phone, email, store_id, product_id, status, note FROM receipts WHERE file_id = g.file_id
       EXCEPT SELECT row_no, sale_id, name, amount, quantity, sale_date, phone, email, store_id, product_id, status, note FROM receipts WHERE file_id = f.file_id)
      UNION ALL
      (SELECT row_no, sale_id, name, amount, quantity, sale_date, phone, email, store_id, product_id, status, note FROM receipts WHERE file_id = f.file_id
       EXCEPT SELECT row_no, sale_id, name, amount, quantity, sale_date, phone, email, store_id, product_id, status, note FROM receipts WHERE file_id = g.file_id))
  ORDER BY ug.uploaded_at, g.file_id LIMIT 1
) o ON true
JOIN uploads uo ON uo.file_id = o.file_id
