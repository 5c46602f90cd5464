SELECT file_id, row_no, batch_id, is_valid_record, error_reason FROM flagged
