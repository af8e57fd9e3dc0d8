SELECT 'file_participant.file_id' AS source, file_id AS missing_id, count(*) AS rows FROM file_participant
 WHERE file_id NOT IN (SELECT file_id FROM data_file WHERE file_id IS NOT NULL) GROUP BY file_id
UNION ALL SELECT 'file_participant.participant_id', participant_id, count(*) FROM file_participant
 WHERE participant_id NOT IN (SELECT participant_id FROM participant WHERE participant_id IS NOT NULL) GROUP BY participant_id
UNION ALL SELECT 'doi_files.file_id', file_id, count(*) FROM doi_files
 WHERE file_id NOT IN (SELECT file_id FROM data_file WHERE file_id IS NOT NULL) GROUP BY file_id
UNION ALL SELECT 'doi_files.doi_id', doi_id, count(*) FROM doi_files
 WHERE doi_id NOT IN (SELECT doi_id FROM doi WHERE doi_id IS NOT NULL) GROUP BY doi_id
UNION ALL SELECT 'ar_file_info.file_id', file_id, count(*) FROM ar_file_info
 WHERE file_id NOT IN (SELECT file_id FROM data_file WHERE file_id IS NOT NULL) GROUP BY file_id
UNION ALL SELECT 'ar_file_info.metadata_type_id', metadata_type_id, count(*) FROM ar_file_info
 WHERE metadata_type_id NOT IN (SELECT metadata_type_id FROM metadata_type WHERE metadata_type_id IS NOT NULL) GROUP BY metadata_type_id
