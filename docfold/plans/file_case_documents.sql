WITH flat AS (SELECT * FROM ({flat_rows}) x WHERE dl_file_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dl_file_id
                               ORDER BY file_id NULLS FIRST, participant_id NULLS FIRST,
                                        doi_id NULLS FIRST, metadata_type_id NULLS FIRST,
                                        release_version NULLS FIRST) AS rn
  FROM flat
),
lists AS (
  SELECT dl_file_id,
         list(tissue_source ORDER BY rn) AS tissue_source,
         list(redcap_id ORDER BY rn) AS participant_id,
         list(tissue_type ORDER BY rn) AS tissue_type,
         list(sample_type ORDER BY rn) AS sample_type,
         list(protocol ORDER BY rn) AS protocol,
         list(sex ORDER BY rn) AS sex,
         list(age_binned ORDER BY rn) AS age,
         bool_or(doi IS NULL) AS has_null_doi,
         list_sort(list_distinct(list(doi))) AS dois
  FROM ranked GROUP BY dl_file_id
)
SELECT r.access, r.platform, r.experimental_strategy, r.data_category, r.workflow_type,
       r.dl_file_id AS file_id, r.file_name, r.data_format, r.file_size, r.data_type,
       r.package_id,
       CASE WHEN l.has_null_doi THEN list_prepend(NULL, l.dois) ELSE l.dois END AS dois,
       {'tissue_source': l.tissue_source,
        'samples': {'participant_id': l.participant_id, 'tissue_type': l.tissue_type,
                    'sample_type': l.sample_type, 'protocol': l.protocol},
        'demographics': {'sex': l.sex, 'age': l.age}} AS cases
FROM ranked r JOIN lists l USING (dl_file_id)
WHERE r.rn = 1
