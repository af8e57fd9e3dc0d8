SELECT participant_id, redcap_id, sample_type, tissue_type, age_binned, sex, protocol,
       decode(tissue_source) AS tissue_source
FROM participant
