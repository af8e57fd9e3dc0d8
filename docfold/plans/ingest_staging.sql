SELECT 'data_file' AS table_name, count(*) AS rows FROM data_file
UNION ALL SELECT 'file_participant', count(*) FROM file_participant
UNION ALL SELECT 'participant', count(*) FROM participant
UNION ALL SELECT 'doi_files', count(*) FROM doi_files
UNION ALL SELECT 'doi', count(*) FROM doi
UNION ALL SELECT 'ar_file_info', count(*) FROM ar_file_info
UNION ALL SELECT 'metadata_type', count(*) FROM metadata_type
