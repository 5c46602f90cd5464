SELECT transaction_id, entity_id, transaction_date, transaction_amount, is_valid_record, quality_flag,
       ingestion_timestamp, source_file
FROM fact
