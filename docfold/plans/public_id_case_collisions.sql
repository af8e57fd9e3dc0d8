SELECT lower(dl_file_id) AS lower_id, list_sort(list(DISTINCT dl_file_id)) AS variants,
       count(*) AS files
FROM data_file WHERE dl_file_id IS NOT NULL
GROUP BY lower(dl_file_id) HAVING count(DISTINCT dl_file_id) > 1
