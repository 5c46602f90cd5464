SELECT CASE WHEN m.entity_id IS NULL THEN 'none' ELSE coalesce(m.tier, 'unknown') END AS tier,
       strftime(f.transaction_date, '%Y-%m') AS month, sum(f.transaction_amount) AS revenue, count(*) AS transactions,
       count(DISTINCT f.entity_id) AS customers
FROM (SELECT * FROM fact WHERE transaction_date IS NOT NULL) f
LEFT JOIN (
  SELECT name AS entity_id, arg_min_null(tier, member_id) AS tier
  FROM (
    SELECT member_id,
           lower(regexp_replace(coalesce(name, ''), '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name,
           lower(regexp_replace(tier, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS tier
    FROM (SELECT m.*, row_number() OVER (PARTITION BY member_id ORDER BY u.uploaded_at DESC NULLS LAST, m.file_id DESC, m.row_no DESC) AS rn
          FROM members m LEFT JOIN uploads u ON m.file_id = u.file_id)
    WHERE rn = 1
  ) GROUP BY name
) m ON f.entity_id = m.entity_id
GROUP BY 1, 2
