WITH cells AS (
    SELECT dl_file_id, file_id, participant_id, metadata_type_id, unnest([
        {'field': 'access', 'value': access}, {'field': 'platform', 'value': platform},
        {'field': 'experimental_strategy', 'value': experimental_strategy},
        {'field': 'data_category', 'value': data_category}, {'field': 'workflow_type', 'value': workflow_type},
        {'field': 'file_name', 'value': file_name}, {'field': 'data_format', 'value': data_format},
        {'field': 'file_size', 'value': CAST(file_size AS VARCHAR)}, {'field': 'data_type', 'value': data_type},
        {'field': 'package_id', 'value': package_id}]) AS cell
    FROM ({flat_rows}) flat WHERE dl_file_id IS NOT NULL),
shown AS (
    SELECT dl_file_id, cell.field AS field, cell.value AS value, first_value(cell.value) OVER (
        PARTITION BY dl_file_id, cell.field ORDER BY file_id, participant_id, metadata_type_id) AS shown
    FROM cells)
SELECT dl_file_id, field, shown, list(value ORDER BY value NULLS FIRST) AS hidden
FROM (SELECT DISTINCT * FROM shown WHERE value IS DISTINCT FROM shown) other
GROUP BY dl_file_id, field, shown
