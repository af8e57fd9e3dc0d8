SELECT dl_file_id, count(*) AS files FROM data_file
WHERE dl_file_id IS NOT NULL GROUP BY dl_file_id HAVING count(*) > 1
