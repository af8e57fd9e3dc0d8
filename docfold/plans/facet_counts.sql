WITH docs AS ({search_documents}),
pairs AS (
  SELECT 'access' AS facet, access AS value FROM docs
  UNION ALL SELECT 'platform', platform FROM docs
  UNION ALL SELECT 'data_category', data_category FROM docs
  UNION ALL SELECT 'data_format', data_format FROM docs
  UNION ALL SELECT 'data_type', data_type FROM docs
  UNION ALL SELECT 'experimental_strategy', unnest(experimental_strategy) FROM docs
  UNION ALL SELECT 'workflow_type', unnest(workflow_type) FROM docs
  UNION ALL SELECT 'doi', unnest(dois) FROM docs
  UNION ALL SELECT 'sample_type', unnest(sample_type) FROM docs
  UNION ALL SELECT 'tissue_type', unnest(tissue_type) FROM docs
  UNION ALL SELECT 'protocol', unnest(protocol) FROM docs
  UNION ALL SELECT 'sex', unnest(sex) FROM docs
  UNION ALL SELECT 'age_binned', unnest(age_binned) FROM docs
  UNION ALL SELECT 'tissue_source', unnest(tissue_source) FROM docs
)
SELECT facet, value, count(*) AS documents FROM pairs WHERE value IS NOT NULL GROUP BY facet, value
