WITH typed AS (
  SELECT DISTINCT a.file_id, m.data_type FROM ar_file_info a
  JOIN metadata_type m ON m.metadata_type_id = a.metadata_type_id
  WHERE a.release_sunset_version IS NULL
), ranked AS (
  SELECT t.data_type, f.file_id, f.dl_file_id, f.file_size,
         row_number() OVER (PARTITION BY t.data_type ORDER BY f.file_size DESC, f.file_id) AS rank
  FROM typed t JOIN data_file f ON f.file_id = t.file_id WHERE f.file_size IS NOT NULL
)
SELECT data_type, CAST(rank AS INTEGER) AS rank, file_id, dl_file_id, file_size
FROM ranked WHERE rank <= 10
