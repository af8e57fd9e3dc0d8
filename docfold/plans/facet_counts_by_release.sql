SELECT release_version, access, data_type, count(DISTINCT dl_file_id) AS files
FROM ({flat_rows}) x WHERE dl_file_id IS NOT NULL
GROUP BY release_version, access, data_type
