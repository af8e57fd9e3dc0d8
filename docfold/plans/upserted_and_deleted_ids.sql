SELECT d.dl_file_id, count(*) AS delete_rows
FROM ({sunset_deletes}) d
WHERE d.dl_file_id IN (SELECT file_id FROM ({search_documents}) s)
GROUP BY d.dl_file_id
