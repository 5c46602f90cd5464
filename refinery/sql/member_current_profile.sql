SELECT member_id,
       lower(regexp_replace(coalesce(name, ''), '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name,
       email, phone,
       lower(regexp_replace(tier, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS tier,
       CAST(CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(signup_date), '%Y-%m-%d')
                 WHEN regexp_full_match(trim(signup_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(signup_date), '%m/%d/%Y') END AS DATE) AS signup_date,
       file_id, lists
FROM (SELECT m.*, row_number() OVER (PARTITION BY member_id ORDER BY u.uploaded_at DESC NULLS LAST, m.file_id DESC, m.row_no DESC) AS rn,
             count(DISTINCT m.file_id) OVER (PARTITION BY member_id) AS lists
      FROM members m LEFT JOIN uploads u ON m.file_id = u.file_id)
WHERE rn = 1
