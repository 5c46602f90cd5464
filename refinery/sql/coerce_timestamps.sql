SELECT file_id, row_no, sale_date AS raw_sale_date, _sale_ts AS sale_date FROM checked
