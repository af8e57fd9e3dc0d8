WITH flat AS ({search_flat}),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY dl_file_id
                            ORDER BY file_id NULLS FIRST, participant_id NULLS FIRST,
                                     doi_id NULLS FIRST, metadata_type_id NULLS FIRST,
                                     release_version NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY dl_file_id) AS n
  FROM flat
),
sets AS (
  SELECT dl_file_id,
         list_sort(list_distinct(list(experimental_strategy) FILTER (WHERE experimental_strategy <> ''))) AS experimental_strategy,
         list_sort(list_distinct(list(workflow_type) FILTER (WHERE workflow_type <> ''))) AS workflow_type,
         list_sort(list_distinct(list(doi) FILTER (WHERE doi <> ''))) AS dois,
         list_sort(list_distinct(list(redcap_id) FILTER (WHERE redcap_id <> ''))) AS redcap_id,
         list_sort(list_distinct(list(sample_type) FILTER (WHERE sample_type <> ''))) AS sample_type,
         list_sort(list_distinct(list(tissue_type) FILTER (WHERE tissue_type <> ''))) AS tissue_type,
         list_sort(list_distinct(list(protocol) FILTER (WHERE protocol <> ''))) AS protocol,
         list_sort(list_distinct(list(sex) FILTER (WHERE sex <> ''))) AS sex,
         list_sort(list_distinct(list(age_binned) FILTER (WHERE age_binned <> ''))) AS age_binned,
         list_sort(list_distinct(list(tissue_source) FILTER (WHERE tissue_source <> ''))) AS tissue_source
  FROM flat GROUP BY dl_file_id
)
SELECT nullif(r.access, '') AS access,
       nullif(r.platform, '') AS platform,
       CASE WHEN len(s.experimental_strategy) > 0 THEN s.experimental_strategy END AS experimental_strategy,
       nullif(r.data_category, '') AS data_category,
       CASE WHEN len(s.workflow_type) > 0 THEN s.workflow_type END AS workflow_type,
       nullif(r.dl_file_id, '') AS file_id,
       nullif(r.file_name, '') AS file_name,
       nullif(r.data_format, '') AS data_format,
       r.file_size,
       nullif(r.data_type, '') AS data_type,
       nullif(r.package_id, '') AS package_id,
       CASE WHEN len(s.dois) > 0 THEN s.dois END AS dois,
       CASE WHEN len(s.redcap_id) > 0 THEN s.redcap_id END AS redcap_id,
       CASE WHEN len(s.sample_type) > 0 THEN s.sample_type END AS sample_type,
       CASE WHEN len(s.tissue_type) > 0 THEN s.tissue_type END AS tissue_type,
       CASE WHEN len(s.protocol) > 0 THEN s.protocol END AS protocol,
       CASE WHEN len(s.sex) > 0 THEN s.sex END AS sex,
       CASE WHEN len(s.age_binned) > 0 THEN s.age_binned END AS age_binned,
       CASE WHEN len(s.tissue_source) > 0 THEN s.tissue_source END AS tissue_source,
       CASE WHEN r.release_version IS NOT DISTINCT FROM (SELECT max(release_version) FROM ar_file_info)
            THEN ['Recently Released'] END AS release_version,
       nullif(CASE WHEN r.n = 1 THEN replace(r.redcap_id, '-', '') ELSE 'Multiple Participants' END, '')
         AS participant_id_sort,
       nullif(substring(r.file_name, 38), '') AS file_name_sort,
       CASE WHEN r.platform IS NULL OR r.platform = '' THEN 'aaaaa' ELSE r.platform END AS platform_sort
FROM ranked r JOIN sets s USING (dl_file_id)
WHERE r.rn = 1
