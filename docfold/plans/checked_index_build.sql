WITH file_participant AS (
  SELECT DISTINCT * FROM main.file_participant
  WHERE file_id IN (SELECT file_id FROM data_file)
    AND participant_id IN (SELECT participant_id FROM main.participant)),
doi_files AS (
  SELECT DISTINCT * FROM main.doi_files
  WHERE file_id IN (SELECT file_id FROM data_file) AND doi_id IN (SELECT doi_id FROM doi)),
ar_file_info AS (
  SELECT DISTINCT * FROM main.ar_file_info
  WHERE file_id IN (SELECT file_id FROM data_file)
    AND metadata_type_id IN (SELECT metadata_type_id FROM metadata_type)),
participant AS (
  SELECT * FROM main.participant
  WHERE tissue_source IS NULL OR TRY(decode(tissue_source)) IS NOT NULL),
built AS ({file_case_documents})
SELECT access, platform, experimental_strategy, data_category, workflow_type, file_id, file_name,
       data_format, file_size, data_type, package_id, dois, cases.tissue_source,
       cases.samples.participant_id, cases.samples.tissue_type, cases.samples.sample_type,
       cases.samples.protocol, cases.demographics.sex, cases.demographics.age
FROM built
