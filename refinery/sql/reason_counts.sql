SELECT reason, count(*) AS rows, count(*) FILTER (WHERE is_valid_record) AS valid_rows
FROM (SELECT unnest(string_split(error_reason, '; ')) AS reason, is_valid_record FROM silver)
WHERE reason <> '' GROUP BY reason
