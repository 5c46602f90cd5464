SELECT transaction_id, entity_id, transaction_date, transaction_amount, is_valid_record, quality_flag,
       ingestion_timestamp, source_file
FROM fact WHERE transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
