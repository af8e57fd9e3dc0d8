-- Active flat catalogue rows with their ordering columns (DuckDB), the base of the checks below.
SELECT f.file_id, fp.participant_id, fd.doi_id, a.metadata_type_id, a.release_version,
       f.dl_file_id, p.redcap_id, p.sample_type, p.tissue_type, p.age_binned, p.sex, d.doi,
       m.access, m.platform, m.experimental_strategy, m.data_category, m.workflow_type,
       m.data_format, m.data_type, f.file_name, f.file_size, p.protocol, f.package_id,
       decode(p.tissue_source) AS tissue_source
FROM data_file f
JOIN file_participant fp ON f.file_id = fp.file_id
JOIN participant p ON fp.participant_id = p.participant_id
LEFT JOIN doi_files fd ON f.file_id = fd.file_id
LEFT JOIN doi d ON fd.doi_id = d.doi_id
JOIN ar_file_info a ON f.file_id = a.file_id
JOIN metadata_type m ON a.metadata_type_id = m.metadata_type_id
WHERE a.release_sunset_version IS NULL
