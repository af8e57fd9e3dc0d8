SELECT CAST(row_number() OVER (ORDER BY flat_rows DESC, dl_file_id) AS INTEGER) AS rank,
       dl_file_id, flat_rows
FROM ({document_row_counts}) c
ORDER BY flat_rows DESC, dl_file_id LIMIT 100
