WITH flat AS (SELECT * FROM ({flat_rows}) x WHERE redcap_id IS NOT NULL AND dl_file_id IS NOT NULL),
sizes AS (
  SELECT redcap_id, coalesce(sum(file_size), 0)::BIGINT AS bytes
  FROM (SELECT DISTINCT redcap_id, file_id, file_size FROM flat) GROUP BY redcap_id)
SELECT redcap_id,
       list_sort(list(DISTINCT sample_type) FILTER (sample_type <> '')) AS sample_type,
       list_sort(list(DISTINCT tissue_type) FILTER (tissue_type <> '')) AS tissue_type,
       list_sort(list(DISTINCT protocol) FILTER (protocol <> '')) AS protocol,
       list_sort(list(DISTINCT sex) FILTER (sex <> '')) AS sex,
       list_sort(list(DISTINCT age_binned) FILTER (age_binned <> '')) AS age_binned,
       list_sort(list(DISTINCT tissue_source) FILTER (tissue_source <> '')) AS tissue_source,
       list_sort(list(DISTINCT access) FILTER (access <> '')) AS access,
       list_sort(list(DISTINCT platform) FILTER (platform <> '')) AS platform,
       list_sort(list(DISTINCT experimental_strategy) FILTER (experimental_strategy <> '')) AS experimental_strategy,
       list_sort(list(DISTINCT data_category) FILTER (data_category <> '')) AS data_category,
       list_sort(list(DISTINCT workflow_type) FILTER (workflow_type <> '')) AS workflow_type,
       list_sort(list(DISTINCT data_format) FILTER (data_format <> '')) AS data_format,
       list_sort(list(DISTINCT data_type) FILTER (data_type <> '')) AS data_type,
       list_sort(list(DISTINCT doi) FILTER (doi <> '')) AS dois,
       count(DISTINCT dl_file_id) AS files, any_value(bytes) AS bytes
FROM flat JOIN sizes USING (redcap_id) GROUP BY redcap_id
