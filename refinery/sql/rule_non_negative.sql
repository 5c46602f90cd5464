SELECT file_id, row_no, _amount AS amount, _neg AS negative FROM flagged
