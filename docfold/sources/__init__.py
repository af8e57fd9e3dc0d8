"""Readers for the staging catalogue and the stored index."""

from docfold.sources.staging import (
    Staging,
    decode_binary_columns,
    read_index,
    read_staging,
    read_staging_jdbc,
    read_table,
)

__all__ = ["Staging", "decode_binary_columns", "read_index", "read_staging",
           "read_staging_jdbc", "read_table"]
