SELECT * FROM file_cases_index
