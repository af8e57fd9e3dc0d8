WITH people AS (
    SELECT DISTINCT participant_id, redcap_id, age_binned, protocol, sample_type, sex, tissue_source, tissue_type
    FROM ({flat_rows}) flat),
alone AS (
    SELECT p.participant_id, p.redcap_id, m.mask FROM people p CROSS JOIN (SELECT unnest(range(64)) AS mask) m
    WHERE NOT EXISTS (
        SELECT 1 FROM people q WHERE q.participant_id <> p.participant_id
        AND (m.mask & 1 = 0 OR q.age_binned IS NOT DISTINCT FROM p.age_binned)
        AND (m.mask & 2 = 0 OR q.protocol IS NOT DISTINCT FROM p.protocol)
        AND (m.mask & 4 = 0 OR q.sample_type IS NOT DISTINCT FROM p.sample_type)
        AND (m.mask & 8 = 0 OR q.sex IS NOT DISTINCT FROM p.sex)
        AND (m.mask & 16 = 0 OR q.tissue_source IS NOT DISTINCT FROM p.tissue_source)
        AND (m.mask & 32 = 0 OR q.tissue_type IS NOT DISTINCT FROM p.tissue_type)))
SELECT participant_id, redcap_id, concat_ws(',',
    CASE WHEN mask & 1 > 0 THEN 'age_binned' END, CASE WHEN mask & 2 > 0 THEN 'protocol' END,
    CASE WHEN mask & 4 > 0 THEN 'sample_type' END, CASE WHEN mask & 8 > 0 THEN 'sex' END,
    CASE WHEN mask & 16 > 0 THEN 'tissue_source' END, CASE WHEN mask & 32 > 0 THEN 'tissue_type' END) AS traits
FROM alone a WHERE NOT EXISTS (
    SELECT 1 FROM alone b WHERE b.participant_id = a.participant_id AND b.mask <> a.mask AND b.mask & a.mask = b.mask)
