{flat_rows}
