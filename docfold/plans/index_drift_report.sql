WITH fresh AS ({file_case_documents})
SELECT coalesce(f.file_id, s.doc_id) AS doc_id,
       CASE WHEN s.doc_id IS NULL THEN 'missing'
            WHEN f.file_id IS NULL THEN 'stale'
            WHEN f.access IS DISTINCT FROM s.access
              OR f.platform IS DISTINCT FROM s.platform
              OR f.experimental_strategy IS DISTINCT FROM s.experimental_strategy
              OR f.data_category IS DISTINCT FROM s.data_category
              OR f.workflow_type IS DISTINCT FROM s.workflow_type
              OR f.file_id IS DISTINCT FROM s.file_id
              OR f.file_name IS DISTINCT FROM s.file_name
              OR f.data_format IS DISTINCT FROM s.data_format
              OR f.data_type IS DISTINCT FROM s.data_type
              OR f.package_id IS DISTINCT FROM s.package_id
              OR CAST(f.file_size AS VARCHAR) IS DISTINCT FROM s.file_size
              OR f.dois IS DISTINCT FROM s.dois
              OR f.cases IS DISTINCT FROM s.cases THEN 'changed'
            ELSE 'same' END AS status
FROM fresh f FULL JOIN file_cases_index s ON f.file_id = s.doc_id
