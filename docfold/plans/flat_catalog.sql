SELECT dl_file_id, redcap_id, sample_type, tissue_type, age_binned, sex, doi, access, platform,
       experimental_strategy, data_category, workflow_type, data_format, data_type, file_name,
       file_size, protocol, package_id, tissue_source, release_version
FROM ({flat_rows}) flat
