WITH v AS (
  SELECT release_version AS release FROM ar_file_info WHERE release_version IS NOT NULL
  UNION SELECT release_sunset_version FROM ar_file_info WHERE release_sunset_version IS NOT NULL
), added AS (
  SELECT i.release_version AS release, count(*) AS files, sum(f.file_size) AS bytes
  FROM (SELECT DISTINCT release_version, file_id FROM ar_file_info WHERE release_version IS NOT NULL) i
  LEFT JOIN data_file f ON f.file_id = i.file_id GROUP BY i.release_version
)
SELECT v.release,
       (SELECT count(*) FROM ar_file_info a WHERE a.release_version = v.release) AS introduced_rows,
       (SELECT count(*) FROM ar_file_info a WHERE a.release_sunset_version = v.release) AS retired_rows,
       (SELECT count(*) FROM ar_file_info a WHERE a.release_version = v.release AND a.release_sunset_version IS NULL) AS active_rows,
       coalesce(added.files, 0) AS files_introduced,
       coalesce(added.bytes, 0) AS bytes_introduced
FROM v LEFT JOIN added ON added.release = v.release
