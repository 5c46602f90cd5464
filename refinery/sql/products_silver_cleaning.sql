SELECT file_id, row_no, product_id, product_name, category, price, cost, updated_at, batch_id, _ingestion_timestamp,
       source_file, is_valid_record, error_reason, 'validated' AS status, 'silver' AS layer
FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, product_id, is_valid_record ORDER BY _up, file_id, row_no) AS _rn
  FROM (
    SELECT p.file_id, p.row_no, p.product_id,
           lower(regexp_replace(coalesce(p.product_name, ''), '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS product_name,
           lower(regexp_replace(coalesce(p.category, ''), '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS category,
           p._price AS price, coalesce(p._cost, md.med) AS cost, p.updated_at, f.batch_id, f.batch_time AS _ingestion_timestamp,
           f.file_name AS source_file, f.uploaded_at AS _up,
           NOT coalesce(p._price < 0, false) AS is_valid_record,
           concat_ws('; ', CASE WHEN p._cost IS NULL THEN 'Imputed cost' END, CASE WHEN coalesce(p._price < 0, false) THEN 'Negative price' END) AS error_reason
    FROM (SELECT *,
            CASE WHEN isnan(cost) THEN NULL ELSE cost END AS _cost,
            CASE WHEN regexp_full_match(ps, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(ps AS DOUBLE))
                 THEN TRY_CAST(ps AS DOUBLE) END AS _price
          FROM (SELECT *, regexp_replace(price, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ps FROM product_feed WHERE product_id IS NOT NULL)) p
    LEFT JOIN manifest f ON p.file_id = f.file_id
    LEFT JOIN (SELECT f2.batch_id, coalesce(quantile_cont(CASE WHEN isnan(q.cost) THEN NULL ELSE q.cost END, 0.5), 0.0) AS med
               FROM product_feed q LEFT JOIN manifest f2 ON q.file_id = f2.file_id WHERE q.product_id IS NOT NULL GROUP BY f2.batch_id) md
      ON f.batch_id IS NOT DISTINCT FROM md.batch_id
  )
)
WHERE _rn = 1
