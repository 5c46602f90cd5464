SELECT k.file_id, k.row_no, k.batch_id, coalesce(CAST(k.quantity AS DOUBLE), m.med) AS quantity, k.quantity IS NULL AS imputed
FROM keyed k LEFT JOIN medians m ON k.batch_id IS NOT DISTINCT FROM m.batch_id
