SELECT f.file_id, f.dl_file_id FROM data_file f
WHERE EXISTS (SELECT 1 FROM ar_file_info a JOIN metadata_type m ON a.metadata_type_id = m.metadata_type_id
              WHERE a.file_id = f.file_id AND a.release_sunset_version IS NULL)
  AND NOT EXISTS (SELECT 1 FROM file_participant fp JOIN participant p ON fp.participant_id = p.participant_id
                  WHERE fp.file_id = f.file_id)
