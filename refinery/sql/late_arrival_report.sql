SELECT batch_id, count(*) AS lines, count(lag) AS dated_lines, count(*) FILTER (WHERE lag > 7) AS late_lines,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (
  SELECT b.batch_id, CAST(timezone('UTC', b._up) AS DATE) - CAST(
    CASE
      WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sd, '%Y-%m-%d')
      WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(sd, 'T', ' '), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(sd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(sd, '%m/%d/%Y')
      WHEN regexp_full_match(sd, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(sd, '%Y/%m/%d')
    END AS DATE) AS lag
  FROM (SELECT *, regexp_replace(sale_date, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sd FROM bronze) b
)
GROUP BY batch_id
