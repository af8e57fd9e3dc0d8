SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, count(*) AS release_rows,
       count(DISTINCT file_id) AS distinct_files
FROM ar_file_info GROUP BY 1
