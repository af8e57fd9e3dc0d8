WITH vals AS (
  SELECT DISTINCT facet, value FROM (
    UNPIVOT (SELECT sample_type, tissue_type, age_binned, sex, protocol FROM participant)
    ON sample_type, tissue_type, age_binned, sex, protocol INTO NAME facet VALUE value)
  UNION
  SELECT DISTINCT facet, value FROM (
    UNPIVOT (SELECT access, platform, experimental_strategy, data_category, workflow_type,
                    data_format, data_type FROM metadata_type)
    ON access, platform, experimental_strategy, data_category, workflow_type, data_format,
       data_type INTO NAME facet VALUE value)
), normal AS (
  SELECT facet, value,
         lower(regexp_replace(regexp_replace(value,
           '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+', ' ', 'g'),
           '^ | $', '', 'g')) AS normal_form
  FROM vals WHERE value IS NOT NULL
)
SELECT facet, normal_form, list_sort(list(value)) AS variants
FROM normal GROUP BY facet, normal_form HAVING count(*) > 1
