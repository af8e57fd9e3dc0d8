WITH flat AS (
  SELECT row_number() OVER (ORDER BY file_id NULLS FIRST, participant_id NULLS FIRST,
                                     doi_id NULLS FIRST, metadata_type_id NULLS FIRST,
                                     release_version NULLS FIRST) AS position, *
  FROM ({audit_rows}) x
),
counts AS (
  SELECT row_number() OVER (ORDER BY release_version NULLS FIRST) AS position, *
  FROM ({audit_counts}) c
)
SELECT coalesce(f.position, c.position) AS position, f.dl_file_id, f.redcap_id, f.sample_type,
       f.tissue_type, f.age_binned, f.sex, f.doi, f.access, f.platform, f.experimental_strategy,
       f.data_category, f.workflow_type, f.data_format, f.data_type, f.file_name, f.file_size,
       f.protocol, f.package_id, f.tissue_source, c.release_version, c.file_count
FROM flat f FULL JOIN counts c ON f.position = c.position
