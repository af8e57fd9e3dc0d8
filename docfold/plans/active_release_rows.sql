SELECT file_id, metadata_type_id, release_version, release_sunset_version, loaded_at
FROM ar_file_info WHERE release_sunset_version IS NULL
