SELECT file_id, row_no, name AS raw_name, _name_n AS name FROM stripped
