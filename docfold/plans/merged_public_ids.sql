SELECT dl_file_id, count(DISTINCT file_id) AS active_files, min(file_id) AS scalar_file_id
FROM ({flat_rows}) x WHERE dl_file_id IS NOT NULL
GROUP BY dl_file_id HAVING count(DISTINCT file_id) > 1
