SELECT CAST(row_number() OVER (ORDER BY file_name_sort NULLS LAST, file_id) AS INTEGER) AS position,
       file_id, file_name_sort
FROM ({search_documents}) d
ORDER BY file_name_sort NULLS LAST, file_id LIMIT 50
