SELECT file_id, row_no, email, NOT _email_bad AS email_valid FROM checked
