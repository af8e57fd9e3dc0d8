WITH release_rows AS (
    SELECT f.dl_file_id, a.release_version AS v, a.release_sunset_version AS s
    FROM ar_file_info a JOIN data_file f ON f.file_id = a.file_id
    WHERE f.dl_file_id IS NOT NULL AND a.release_version IS NOT NULL),
points AS (SELECT v AS release FROM release_rows UNION SELECT s FROM release_rows WHERE s IS NOT NULL),
states AS (
    SELECT dl_file_id, release, bool_or(v <= release AND (s IS NULL OR s > release)) AS live
    FROM release_rows CROSS JOIN points GROUP BY dl_file_id, release),
flips AS (SELECT *, lag(live, 1, false) OVER (PARTITION BY dl_file_id ORDER BY release) AS was FROM states)
SELECT dl_file_id, release, CASE WHEN live THEN 'upsert' ELSE 'delete' END AS action FROM flips WHERE live <> was
