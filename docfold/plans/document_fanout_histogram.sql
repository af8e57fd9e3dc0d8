SELECT flat_rows AS rows, count(*) AS documents FROM ({document_row_counts}) c GROUP BY flat_rows
