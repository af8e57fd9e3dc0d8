SELECT 'data_file' AS table_name, 'null_first_column' AS "check", count(*) FILTER (WHERE file_id IS NULL) AS violations FROM data_file
UNION ALL SELECT 'data_file', 'repeated_rows', (SELECT count(*) FROM data_file) - (SELECT count(*) FROM (SELECT DISTINCT * FROM data_file))
UNION ALL SELECT 'data_file', 'duplicate_key', count(file_id) - count(DISTINCT file_id) FROM data_file
UNION ALL SELECT 'file_participant', 'null_first_column', count(*) FILTER (WHERE file_id IS NULL) FROM file_participant
UNION ALL SELECT 'file_participant', 'repeated_rows', (SELECT count(*) FROM file_participant) - (SELECT count(*) FROM (SELECT DISTINCT * FROM file_participant))
UNION ALL SELECT 'file_participant', 'dangling_participant_id', count(*) FROM file_participant WHERE participant_id IS NOT NULL AND participant_id NOT IN (SELECT participant_id FROM participant WHERE participant_id IS NOT NULL)
UNION ALL SELECT 'file_participant', 'dangling_file_id', count(*) FROM file_participant WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM data_file WHERE file_id IS NOT NULL)
UNION ALL SELECT 'participant', 'null_first_column', count(*) FILTER (WHERE participant_id IS NULL) FROM participant
UNION ALL SELECT 'participant', 'repeated_rows', (SELECT count(*) FROM participant) - (SELECT count(*) FROM (SELECT DISTINCT * FROM participant))
UNION ALL SELECT 'participant', 'duplicate_key', count(participant_id) - count(DISTINCT participant_id) FROM participant
UNION ALL SELECT 'participant', 'invalid_utf8_tissue_source', count(*) FILTER (WHERE tissue_source IS NOT NULL AND try(decode(tissue_source)) IS NULL) FROM participant
UNION ALL SELECT 'doi_files', 'null_first_column', count(*) FILTER (WHERE file_id IS NULL) FROM doi_files
UNION ALL SELECT 'doi_files', 'repeated_rows', (SELECT count(*) FROM doi_files) - (SELECT count(*) FROM (SELECT DISTINCT * FROM doi_files))
UNION ALL SELECT 'doi_files', 'dangling_doi_id', count(*) FROM doi_files WHERE doi_id IS NOT NULL AND doi_id NOT IN (SELECT doi_id FROM doi WHERE doi_id IS NOT NULL)
UNION ALL SELECT 'doi_files', 'dangling_file_id', count(*) FROM doi_files WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM data_file WHERE file_id IS NOT NULL)
UNION ALL SELECT 'doi', 'null_first_column', count(*) FILTER (WHERE doi_id IS NULL) FROM doi
UNION ALL SELECT 'doi', 'repeated_rows', (SELECT count(*) FROM doi) - (SELECT count(*) FROM (SELECT DISTINCT * FROM doi))
UNION ALL SELECT 'doi', 'duplicate_key', count(doi_id) - count(DISTINCT doi_id) FROM doi
UNION ALL SELECT 'ar_file_info', 'null_first_column', count(*) FILTER (WHERE file_id IS NULL) FROM ar_file_info
UNION ALL SELECT 'ar_file_info', 'repeated_rows', (SELECT count(*) FROM ar_file_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ar_file_info))
UNION ALL SELECT 'ar_file_info', 'dangling_file_id', count(*) FROM ar_file_info WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM data_file WHERE file_id IS NOT NULL)
UNION ALL SELECT 'ar_file_info', 'dangling_metadata_type_id', count(*) FROM ar_file_info WHERE metadata_type_id IS NOT NULL AND metadata_type_id NOT IN (SELECT metadata_type_id FROM metadata_type WHERE metadata_type_id IS NOT NULL)
UNION ALL SELECT 'metadata_type', 'null_first_column', count(*) FILTER (WHERE metadata_type_id IS NULL) FROM metadata_type
UNION ALL SELECT 'metadata_type', 'repeated_rows', (SELECT count(*) FROM metadata_type) - (SELECT count(*) FROM (SELECT DISTINCT * FROM metadata_type))
UNION ALL SELECT 'metadata_type', 'duplicate_key', count(metadata_type_id) - count(DISTINCT metadata_type_id) FROM metadata_type
