SELECT dl_file_id, count(*) AS flat_rows FROM ({flat_rows}) x
WHERE dl_file_id IS NOT NULL GROUP BY dl_file_id
