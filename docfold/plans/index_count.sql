SELECT count(*) AS documents FROM file_cases_index
