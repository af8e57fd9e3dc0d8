WITH links AS (SELECT DISTINCT file_id, participant_id FROM file_participant),
pairs AS (
  SELECT a.participant_id AS p1, b.participant_id AS p2, count(*) AS shared_files
  FROM links a JOIN links b ON a.file_id = b.file_id AND a.participant_id < b.participant_id
  GROUP BY a.participant_id, b.participant_id
)
SELECT CAST(row_number() OVER (ORDER BY shared_files DESC, p1, p2) AS INTEGER) AS rank, p1, p2, shared_files
FROM pairs ORDER BY shared_files DESC, p1, p2 LIMIT 100
