WITH active AS (SELECT DISTINCT dl_file_id FROM data_file WHERE dl_file_id IS NOT NULL AND file_id IN
                (SELECT file_id FROM ar_file_info WHERE release_sunset_version IS NULL)),
links AS (SELECT DISTINCT df.doi_id, f.file_id, f.dl_file_id,
                 f.dl_file_id IN (SELECT dl_file_id FROM active) AS is_active
          FROM doi_files df JOIN data_file f ON f.file_id = df.file_id)
SELECT d.doi_id, d.doi, count(DISTINCT l.file_id) AS files,
       count(DISTINCT l.dl_file_id) AS public_ids,
       count(DISTINCT l.dl_file_id) FILTER (WHERE l.is_active) AS active_public_ids
FROM doi d LEFT JOIN links l ON l.doi_id = d.doi_id
GROUP BY d.doi_id, d.doi
