SELECT file_id, row_no, member_id, name, email, phone, signup_date, tier, batch_id, _ingestion_timestamp, _source_system,
       source_file, is_valid_record, error_reason, 'validated' AS status, 'silver' AS layer
FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, member_id, is_valid_record ORDER BY _up, file_id, row_no) AS _rn
  FROM (
    SELECT m.file_id, m.row_no, m.member_id,
           lower(regexp_replace(coalesce(m.name, ''), '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name, m.email, m.phone,
           CASE WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sd, '%Y-%m-%d')
                WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(sd, 'T', ' '), '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(sd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(sd, '%m/%d/%Y')
                WHEN regexp_full_match(sd, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(sd, '%Y/%m/%d') END AS signup_date,
           m.tier, f.batch_id, f.batch_time AS _ingestion_timestamp, f.source_system AS _source_system, f.file_name AS source_file,
           f.uploaded_at AS _up,
           NOT (pb OR eb) AS is_valid_record,
           concat_ws('; ', CASE WHEN pb THEN 'Invalid phone format' END, CASE WHEN eb THEN 'Invalid email format' END) AS error_reason
    FROM (SELECT *,
            regexp_replace(signup_date, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sd,
            NOT (phone IS NULL OR phone = '' OR regexp_full_match(regexp_replace(phone, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{Nd}{10}|\p{Nd}{3}-\p{Nd}{3}-\p{Nd}{4}|\+1\p{Nd}{10}')) AS pb,
            NOT (email IS NULL OR email = '' OR regexp_full_match(regexp_replace(email, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')) AS eb
          FROM members WHERE member_id IS NOT NULL) m
    LEFT JOIN manifest f ON m.file_id = f.file_id
  )
)
WHERE _rn = 1
