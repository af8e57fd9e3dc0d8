WITH sizes AS (
  SELECT doc_id,
         coalesce(len(cases.tissue_source), 0) AS a,
         coalesce(len(cases.samples.participant_id), 0) AS b,
         coalesce(len(cases.samples.tissue_type), 0) AS c,
         coalesce(len(cases.samples.sample_type), 0) AS d,
         coalesce(len(cases.samples.protocol), 0) AS e,
         coalesce(len(cases.demographics.sex), 0) AS f,
         coalesce(len(cases.demographics.age), 0) AS g
  FROM file_cases_index
)
SELECT doc_id, CAST(least(a, b, c, d, e, f, g) AS INTEGER) AS min_length,
       CAST(greatest(a, b, c, d, e, f, g) AS INTEGER) AS max_length
FROM sizes WHERE least(a, b, c, d, e, f, g) <> greatest(a, b, c, d, e, f, g)
