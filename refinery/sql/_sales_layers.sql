-- Shared definitions: Bronze, Silver and the sales fact over uploads and receipts.
-- WS below is the Unicode White_Space class, spelled out because RE2's \s is ASCII only.
manifest AS (
  SELECT file_id, batch_id, file_name, source_system, uploaded_at,
         strftime(timezone('UTC', min(uploaded_at) OVER (PARTITION BY batch_id)), '%Y-%m-%dT%H:%M:%SZ') AS batch_time
  FROM uploads
),
bronze AS (
  SELECT r.file_id, r.row_no, r.sale_id, r.name, r.amount, r.quantity, r.sale_date, r.phone, r.email,
         r.store_id, r.product_id, r.status, r.note, m.batch_id, m.batch_time AS _ingestion_timestamp,
         m.source_system AS _source_system, m.file_name AS source_file, 'bronze' AS layer, m.uploaded_at AS _up
  FROM receipts r LEFT JOIN manifest m ON r.file_id = m.file_id
),
keyed AS (
  SELECT * FROM bronze WHERE sale_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
),
stripped AS (
  SELECT *,
    regexp_replace(amount, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS _amt_s,
    regexp_replace(sale_date, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS _sd_s,
    regexp_replace(phone, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS _ph_s,
    regexp_replace(email, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS _em_s,
    lower(regexp_replace(coalesce(name, ''), '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS _name_n
  FROM keyed
),
checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(_amt_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(_amt_s AS DOUBLE)) THEN TRY_CAST(_amt_s AS DOUBLE) END AS _amount,
    CASE
      WHEN regexp_full_match(_sd_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(_sd_s, '%Y-%m-%d')
      WHEN regexp_full_match(_sd_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(_sd_s, 'T', ' '), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(_sd_s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(_sd_s, '%m/%d/%Y')
      WHEN regexp_full_match(_sd_s, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(_sd_s, '%Y/%m/%d')
    END AS _sale_ts,
    NOT (phone IS NULL OR phone = '' OR regexp_full_match(_ph_s, '\p{Nd}{10}|\p{Nd}{3}-\p{Nd}{3}-\p{Nd}{4}|\+1\p{Nd}{10}')) AS _phone_bad,
    NOT (email IS NULL OR email = '' OR regexp_full_match(_em_s, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')) AS _email_bad
  FROM stripped
),
flagged AS (
  SELECT *,
    coalesce(_amount < 0, false) AS _neg,
    NOT (coalesce(_amount < 0, false) OR _phone_bad OR _email_bad) AS is_valid_record,
    concat_ws('; ',
      CASE WHEN quantity IS NULL THEN 'Imputed quantity' END,
      CASE WHEN coalesce(_amount < 0, false) THEN 'Negative amount' END,
      CASE WHEN _phone_bad THEN 'Invalid phone format' END,
      CASE WHEN _email_bad THEN 'Invalid email format' END) AS error_reason
  FROM checked
),
medians AS (
  SELECT batch_id, coalesce(quantile_cont(quantity, 0.5), 0.0) AS med FROM keyed GROUP BY batch_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, sale_id, store_id, product_id, is_valid_record
                               ORDER BY _up, file_id, row_no) AS _rn,
            count(*) OVER (PARTITION BY batch_id, sale_id, store_id, product_id, is_valid_record) AS _group_rows
  FROM flagged
),
silver AS (
  SELECT f.file_id, f.row_no, f.sale_id, f._name_n AS name, f._amount AS amount,
         coalesce(CAST(f.quantity AS DOUBLE), m.med) AS quantity, f._sale_ts AS sale_date, f.phone, f.email,
         f.store_id, f.product_id, f.status AS raw_status, f.note, f.batch_id, f._ingestion_timestamp,
         f._source_system, f.source_file, f.is_valid_record, f.error_reason, 'validated' AS status, 'silver' AS layer
  FROM ranked f LEFT JOIN medians m ON f.batch_id IS NOT DISTINCT FROM m.batch_id
  WHERE f._rn = 1
),
fact AS (
  SELECT 'TXN_' || substr(sha256('[' || CASE WHEN batch_id IS NULL THEN 'null' ELSE '"' || batch_id || '"' END
                                  || ',"' || sale_id || '","' || store_id || '","' || product_id || '","'
                                  || CASE WHEN is_valid_record THEN 'true' ELSE 'false' END || '"]'), 1, 32) AS transaction_id,
         coalesce(name, 'UNKNOWN') AS entity_id,
         CAST(sale_date AS DATE) AS transaction_date,
         coalesce(amount, 0.0) AS transaction_amount,
         is_valid_record, error_reason AS quality_flag, _ingestion_timestamp AS ingestion_timestamp, source_file,
         batch_id AS _batch_id
  FROM silver
),
entity_summary AS (
  SELECT entity_id, sum(transaction_amount) AS Total_Revenue, count(*) AS Transaction_Count,
         sum(transaction_amount) / count(*) AS Average_Transaction, min(transaction_date) AS First_Seen,
         max(transaction_date) AS Last_Seen, count(*) FILTER (WHERE is_valid_record) / count(*) AS Quality_Score,
         'gold' AS layer
  FROM fact GROUP BY entity_id
)
