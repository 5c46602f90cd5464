SELECT table_name,
       coalesce(list(column_name ORDER BY pos) FILTER (WHERE lower(column_name) LIKE '%id%'),
                list(column_name ORDER BY pos) FILTER (WHERE column_name = 'name')) AS key_columns,
       coalesce(arg_min(column_name, pos) FILTER (WHERE regexp_matches(lower(column_name), 'name|store|product')),
                arg_min(column_name, pos) FILTER (WHERE lower(column_name) LIKE '%id%'),
                arg_min(column_name, pos)) AS entity_column,
       arg_min(column_name, pos) FILTER (WHERE is_date) AS date_column,
       arg_min(column_name, pos) FILTER (WHERE regexp_matches(lower(column_name), 'amount|price|revenue|sales|total')
                                          AND NOT is_date AND data_type NOT IN ('DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE')
                                          AND NOT lower(column_name) LIKE '%\_id' ESCAPE '\') AS amount_column
FROM (
  SELECT table_name, column_name, ordinal_position AS pos, data_type,
         regexp_matches(lower(column_name), 'date|time')
           AND data_type NOT IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE')
           AND data_type NOT LIKE 'DECIMAL%'
           AND NOT lower(column_name) LIKE '%\_id' ESCAPE '\' AS is_date
  FROM information_schema.columns
  WHERE table_name IN ('receipts', 'members', 'product_feed', 'outlets') AND column_name NOT IN ('file_id', 'row_no')
)
GROUP BY table_name
