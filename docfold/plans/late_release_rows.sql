WITH starts AS (
  SELECT release_version AS w, min(loaded_at) AS s FROM ar_file_info
  WHERE release_version IS NOT NULL GROUP BY release_version
), numbered AS (SELECT row_number() OVER () AS rid, * FROM ar_file_info)
SELECT a.file_id, a.release_version, a.loaded_at, max(st.w) AS newest_started
FROM numbered a JOIN starts st ON st.w > a.release_version AND st.s <= a.loaded_at
GROUP BY a.rid, a.file_id, a.release_version, a.loaded_at
