SELECT a.release_version, count(*) AS file_count
FROM data_file f JOIN ar_file_info a ON f.file_id = a.file_id
GROUP BY a.release_version
