SELECT 'file_participant' AS link_table, file_id, participant_id AS other_id, count(*) AS copies
FROM file_participant GROUP BY file_id, participant_id HAVING count(*) > 1
UNION ALL
SELECT 'doi_files', file_id, doi_id, count(*) FROM doi_files GROUP BY file_id, doi_id HAVING count(*) > 1
