SELECT file_id, row_no, phone, NOT _phone_bad AS phone_valid FROM checked
