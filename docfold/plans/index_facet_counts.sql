SELECT facet, value, count(*) AS documents FROM (
  UNPIVOT (SELECT access, platform, experimental_strategy, data_category, workflow_type,
                  data_format, data_type FROM file_cases_index)
  ON access, platform, experimental_strategy, data_category, workflow_type, data_format, data_type
  INTO NAME facet VALUE value)
WHERE value <> ''
GROUP BY facet, value
