SELECT * FROM ar_file_info
WHERE release_version IS NOT NULL AND release_sunset_version IS NOT NULL
  AND release_sunset_version <= release_version
