SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE pb) AS invalid_phone, count(*) FILTER (WHERE eb) AS invalid_email,
       count(*) FILTER (WHERE pb OR eb) AS invalid_any
FROM (SELECT file_id,
  NOT (phone IS NULL OR phone = '' OR regexp_full_match(regexp_replace(phone, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{Nd}{10}|\p{Nd}{3}-\p{Nd}{3}-\p{Nd}{4}|\+1\p{Nd}{10}')) AS pb,
  NOT (email IS NULL OR email = '' OR regexp_full_match(regexp_replace(email, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')) AS eb
  FROM members)
GROUP BY file_id
