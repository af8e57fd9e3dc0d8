SELECT f.dl_file_id, min(a.release_version) AS first_release, max(a.release_version) AS last_release,
       count(*) AS release_rows, bool_or(a.release_sunset_version IS NULL) AS active
FROM data_file f JOIN ar_file_info a ON a.file_id = f.file_id
WHERE f.dl_file_id IS NOT NULL GROUP BY f.dl_file_id
