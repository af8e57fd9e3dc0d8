WITH links AS (SELECT DISTINCT participant_id, file_id FROM file_participant),
active AS (SELECT DISTINCT f.file_id FROM data_file f JOIN ar_file_info a ON a.file_id = f.file_id
           WHERE a.release_sunset_version IS NULL)
SELECT p.participant_id, p.redcap_id,
       count(l.file_id) AS files, count(act.file_id) AS active_files
FROM participant p LEFT JOIN links l ON l.participant_id = p.participant_id
LEFT JOIN active act ON act.file_id = l.file_id
GROUP BY p.participant_id, p.redcap_id
