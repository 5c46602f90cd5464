SELECT file_id, row_no, amount AS raw_amount, _amount AS amount FROM checked
