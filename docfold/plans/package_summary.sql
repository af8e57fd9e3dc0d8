SELECT f.package_id, count(*) AS files, count(DISTINCT f.dl_file_id) AS public_ids,
       sum(f.file_size) AS bytes,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ar_file_info a WHERE a.file_id = f.file_id
                                        AND a.release_sunset_version IS NULL)) AS active_files
FROM data_file f GROUP BY f.package_id
