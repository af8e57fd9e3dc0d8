SELECT f.file_id, f.dl_file_id FROM data_file f
WHERE NOT EXISTS (SELECT 1 FROM ar_file_info a WHERE a.file_id = f.file_id)
