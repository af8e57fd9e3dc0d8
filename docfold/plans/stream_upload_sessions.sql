WITH loads AS (
    SELECT f.package_id, a.file_id, a.loaded_at,
           lag(a.loaded_at) OVER (PARTITION BY f.package_id ORDER BY a.loaded_at) AS last
    FROM ar_file_info a JOIN data_file f ON f.file_id = a.file_id),
numbered AS (
    SELECT *, sum(CASE WHEN last IS NULL OR loaded_at > last + INTERVAL 7 DAY THEN 1 ELSE 0 END) OVER (
        PARTITION BY package_id ORDER BY loaded_at) AS session
    FROM loads)
SELECT package_id, min(loaded_at) AS session_start, max(loaded_at) AS session_end,
       count(*) AS release_rows, count(DISTINCT file_id) AS files
FROM numbered GROUP BY package_id, session
