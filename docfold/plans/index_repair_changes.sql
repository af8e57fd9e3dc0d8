WITH built AS ({file_case_documents}), drift AS ({index_drift_report})
SELECT d.doc_id AS id, CASE WHEN d.status = 'stale' THEN 1 ELSE 0 END AS seq,
       CASE WHEN d.status = 'stale' THEN 'delete' ELSE 'upsert' END AS op,
       b.access, b.platform, b.experimental_strategy, b.data_category, b.workflow_type, b.file_id,
       b.file_name, b.data_format, b.file_size, b.data_type, b.package_id, b.dois,
       b.cases.tissue_source, b.cases.samples.participant_id, b.cases.samples.tissue_type,
       b.cases.samples.sample_type, b.cases.samples.protocol, b.cases.demographics.sex,
       b.cases.demographics.age
FROM drift d LEFT JOIN built b ON b.file_id = d.doc_id
WHERE d.status <> 'same'
