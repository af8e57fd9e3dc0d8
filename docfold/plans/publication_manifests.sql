SELECT doi, row_number() OVER (PARTITION BY doi ORDER BY file_name NULLS LAST, file_id) AS position,
       file_id, file_name, file_size, access, data_type
FROM (SELECT unnest(dois) AS doi, file_id, file_name, file_size, access, data_type FROM ({search_documents}) docs) cited
