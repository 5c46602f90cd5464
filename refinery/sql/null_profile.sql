SELECT file_id, column_name, count(*) AS lines, count(*) FILTER (WHERE v IS NULL) AS null_values,
       count(*) FILTER (WHERE is_text AND v IS NOT NULL AND regexp_full_match(v, '[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blank_values
FROM (
  SELECT file_id, unnest([
    {'column_name': 'sale_id', 'v': CAST(sale_id AS VARCHAR), 'is_text': false},
    {'column_name': 'name', 'v': name, 'is_text': true},
    {'column_name': 'amount', 'v': amount, 'is_text': true},
    {'column_name': 'quantity', 'v': CAST(quantity AS VARCHAR), 'is_text': false},
    {'column_name': 'sale_date', 'v': sale_date, 'is_text': true},
    {'column_name': 'phone', 'v': phone, 'is_text': true},
    {'column_name': 'email', 'v': email, 'is_text': true},
    {'column_name': 'store_id', 'v': CAST(store_id AS VARCHAR), 'is_text': false},
    {'column_name': 'product_id', 'v': CAST(product_id AS VARCHAR), 'is_text': false},
    {'column_name': 'status', 'v': status, 'is_text': true},
    {'column_name': 'note', 'v': note, 'is_text': true}
  ], recursive := true)
  FROM receipts
)
GROUP BY file_id, column_name
