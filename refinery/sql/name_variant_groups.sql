SELECT _name_n AS normalized, count(*) AS lines,
       count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS variants,
       count(*) FILTER (WHERE name IS NULL) AS null_lines
FROM (SELECT name, lower(regexp_replace(coalesce(name, ''), '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS _name_n
      FROM receipts)
GROUP BY _name_n
