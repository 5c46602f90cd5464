, names AS (
  SELECT name, count(*) AS lines
  FROM (SELECT lower(regexp_replace(coalesce(name, ''), '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name FROM receipts)
  WHERE name != '' GROUP BY name
),
letters AS (SELECT name, lines, length(name) AS n FROM names),
pairs AS (
  SELECT a.name, a.lines, b.name AS likely, b.lines AS likely_lines
  FROM letters a JOIN letters b ON b.lines > a.lines AND abs(a.n - b.n) <= 1
  WHERE (a.n = b.n AND len(list_filter(range(1, a.n + 1), lambda i: a.name[i] != b.name[i])) = 1)
     OR (a.n < b.n AND len(list_filter(range(1, b.n + 1), lambda i: b.name[:i - 1] || b.name[i + 1:] = a.name)) > 0)
     OR (a.n > b.n AND len(list_filter(range(1, a.n + 1), lambda i: a.name[:i - 1] || a.name[i + 1:] = b.name)) > 0)
)
SELECT name, lines, arg_min(likely, (-likely_lines, likely)) AS likely_name, max(likely_lines) AS likely_lines, count(*) AS candidates
FROM pairs GROUP BY name, lines
