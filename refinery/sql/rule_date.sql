SELECT file_id, row_no, sale_date, (sale_date IS NULL OR sale_date = '' OR _sale_ts IS NOT NULL) AS date_valid FROM checked
