SELECT l.source_system, l.month, l.files, l.lines, coalesce(r.rejected_lines, 0) AS rejected_lines,
       coalesce(r.rejected_lines, 0) / l.lines AS rejected_share
FROM (SELECT _source_system AS source_system, substr(_ingestion_timestamp, 1, 7) AS month,
             count(DISTINCT file_id) AS files, count(*) AS lines
      FROM bronze GROUP BY 1, 2) l
LEFT JOIN (SELECT _source_system AS source_system, substr(_ingestion_timestamp, 1, 7) AS month, count(*) AS rejected_lines
           FROM (SELECT _source_system, _ingestion_timestamp FROM bronze WHERE sale_id IS NULL OR store_id IS NULL OR product_id IS NULL
                 UNION ALL SELECT _source_system, _ingestion_timestamp FROM ranked WHERE _rn > 1)
           GROUP BY 1, 2) r
  ON l.source_system IS NOT DISTINCT FROM r.source_system AND l.month IS NOT DISTINCT FROM r.month
