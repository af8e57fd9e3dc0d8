-- The full change set reduced to (id, seq, op); documents are checked on their own.
SELECT file_id AS id, 0 AS seq, 'upsert' AS op FROM ({search_documents}) docs
UNION ALL
SELECT dl_file_id, 1, 'delete' FROM ({sunset_deletes}) dels
